"""Document lengths in flat token files, found by their end-of-document identifiers.

A flat token file is nothing but identifiers of fixed width, without an index. The files are cut into
blocks of tokens, each block is read on its own and searched for the end identifier in one vectorised
step, and a running maximum and sum over the blocks before it (a prefix scan) give where its first
document began and how many documents ended earlier. Documents may span any number of blocks.

A document includes its end identifier. Tokens after a file's last one are a last document with
`closed` false. Empty files have no documents. A file that is cut off inside a token stops the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.session import work_root

BLOCK_TOKENS = 1 << 22


def read_range(path: str, start: int, size: int) -> bytes:
    """Bytes of a file in any store that Arrow's file systems open."""
    from pyarrow import fs

    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        return file.read_at(size, start)


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 2,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """file, document (from 0), start, n_tokens and closed for each document in the files below `path`."""
    work_root(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    blocks = files.select(
        F.col("path").alias("file"), "length",
        F.explode(F.sequence(F.lit(0), F.expr("cast((length - 1) div %d as int)" % (width * block_tokens)))).alias("block"))
    blocks = blocks.repartition("file", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, block in zip(*(batch[c].to_pylist() for c in ("file", "length", "block"))):
                if length % width:
                    raise ValueError("%s ends inside a token" % file)
                start = block * block_tokens
                data = read_range(file, start * width, min(length - start * width, block_tokens * width))
                ends = np.flatnonzero(np.frombuffer(data, "<u%d" % width) == end_id) + start
                tail = (length // width - 1) if (start + block_tokens) * width >= length else None
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block], pa.int32()), pa.array([tail], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], names=["file", "block", "tail", "ends"])

    found = blocks.mapInArrow(search, "file string, block int, tail bigint, ends array<bigint>").checkpoint()
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Two numbers a block meet here, not the ends themselves.
    scan = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    rows = found.join(scan, ["file", "block"])
    last = F.coalesce(F.array_max("ends"), F.col("previous"))
    rows = rows.withColumn("open", F.col("tail") > last).withColumn(
        "ends", F.when(F.col("open"), F.concat("ends", F.array("tail"))).otherwise(F.col("ends")))
    starts = F.concat(F.array("previous"), "ends")
    return rows.withColumn("starts", starts).select(
        "file", "earlier", "open", F.size("ends").alias("n"), "starts", F.posexplode("ends").alias("at", "end")).select(
        "file", (F.col("earlier") + F.col("at")).alias("document"), (F.expr("starts[at]") + 1).alias("start"),
        (F.col("end") - F.expr("starts[at]")).alias("n_tokens"),
        (~(F.coalesce("open", F.lit(False)) & (F.col("at") == F.col("n") - 1))).alias("closed"))
