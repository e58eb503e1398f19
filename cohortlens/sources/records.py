"""Delimited text whose quoted cells may hold line breaks, read by many tasks per file.

A line break ends a record only outside quotes, and whether a line starts inside depends on every quote
before it. So the quotes are first counted per block of the file. The running total over a file's
blocks tells each block whether it starts inside a quoted cell, after which every block finds its own
records. A record that crosses the end of a block comes out in pieces, which are put together at the
end; only blocks with such an end are read again for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TextLayout:
    """How delimited text is written: headered, with quotes inside quoted cells doubled.

    Without `line_end`, lines may end in LF, CRLF or CR, and no cell may hold a line break. With it,
    quoted cells may hold any.
    """

    sep: str = ","
    line_end: str | None = None

    def options(self) -> dict:
        return {"sep": self.sep, "quote": '"', "escape": '"', "mode": "FAILFAST", "inferSchema": "false"}


BLOCK = ["file", "block"]


def numbered_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """file, block (its first byte) and value of each line, in order within a block."""
    return spark.read.option("lineSep", line_end).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def block_states(lines: DataFrame) -> DataFrame:
    """Whether each block starts and ends inside a quoted cell; one row per block."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    return lines.groupBy(*BLOCK).agg(F.sum(quotes).alias("quotes")).select(
        *BLOCK, ((so_far - F.col("quotes")) % 2 == 1).alias("starts_inside"), (so_far % 2 == 1).alias("ends_inside"))


def pieces(lines: DataFrame, line_end: str) -> DataFrame:
    """file, block, place, opens, whole and text of each record, or part of one at a block's ends.

    `lines` has `starts_inside`. `place` counts from 0 in each block, and `opens` is true unless the
    piece continues an earlier block's last one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, place, opens, inside, held = None, 0, True, False, []

        def piece(whole):
            return {"file": at[0], "block": at[1], "place": place, "opens": opens, "whole": whole and opens,
                    "text": line_end.join(held)}

        for batch in batches:
            out = []
            for file, block, value, starts_inside in zip(*(batch[c].to_pylist() for c in (*BLOCK, "value", "starts_inside"))):
                if (file, block) != at:
                    if held:
                        out.append(piece(False))
                    at, place, opens, inside, held = (file, block), 0, not starts_inside, starts_inside, []
                held.append(value)
                inside ^= value.count('"') % 2 == 1
                if not inside:
                    out.append(piece(True))
                    place, opens, held = place + 1, True, []
            yield pa.RecordBatch.from_pylist(out, SCHEMA)
        if held:
            yield pa.RecordBatch.from_pylist([piece(False)], SCHEMA)

    return lines.mapInArrow(run, "file string, block bigint, place bigint, opens boolean, whole boolean, text string")


SCHEMA = pa.schema([("file", pa.string()), ("block", pa.int64()), ("place", pa.int64()), ("opens", pa.bool_()),
                    ("whole", pa.bool_()), ("text", pa.string())])


def records(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """file, block, place and text of every record, the header of each file included."""
    lines = numbered_lines(spark, path, line_end)
    states = block_states(lines)
    # One row per block of text, some 100 MB, so the states stay small however much there is. A broadcast
    # join also keeps the lines in order.
    whole = pieces(lines.join(F.broadcast(states.drop("ends_inside")), BLOCK), line_end).where("whole")
    cut = states.where("starts_inside or ends_inside").drop("ends_inside")
    parts = pieces(lines.join(F.broadcast(cut), BLOCK), line_end).where("not whole")
    number = F.count_if("opens").over(Window.partitionBy("file").orderBy("block", "place"))
    joined = parts.withColumn("number", number).groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("block", "place", "text"))).alias("parts"))
    return whole.select(*BLOCK, "place", "text").union(joined.select(
        "file", F.col("parts")[0]["block"], F.col("parts")[0]["place"], F.array_join("parts.text", line_end)))


def read_quoted_text(spark: SparkSession, path: str, layout: TextLayout) -> DataFrame:
    """All cells as text, under the names in the header. A row with another number of cells stops the job."""
    options = {**layout.options(), "multiLine": "true"}
    # Only the header is read here.
    header = spark.read.options(header=True, lineSep=layout.line_end, **options).csv(path).schema
    body = records(spark, path, layout.line_end).where("(block > 0 or place > 0) and text <> ''")
    row = F.from_csv("text", F.lit(header.toDDL()), {**options, "lineSep": "\n"})
    return body.select(row.alias("row")).select("row.*")
