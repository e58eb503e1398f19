"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits; bit i is 1 if it is set in over half of the hashes of its
word shingles. Two documents are linked if their fingerprints differ in at most `RADIUS` bits.

The links are found in 2^(RADIUS+1) - 1 tables. Every bit position gets a vector of RADIUS+1 bits,
and table v keeps the positions whose vector has an odd overlap with v. The vectors of up to RADIUS
differing positions never span the whole space, so some v overlaps evenly with all of them: in that
table the pair agrees on every kept bit and meets in one bucket. No pair within the radius is missed.

Equal fingerprints are one node. A bucket with many fingerprints is cut into parts, and every pair
of parts is compared in its own row, so no task holds a whole large bucket. Within a row only a
spanning forest of the links is kept, never all pairs. Components then follow from the forests.

A null or empty text has fingerprint 0 and is linked like any other. Null ids group with the rest
but never name a group unless all its ids are null. Repeated rows belong to one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.texts import free_name, lowered, table, words
from cohortlens.session import work_root

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
PART_ROWS = 1024  # fingerprints of one bucket that are compared with as many others in one row
CHUNK = 1 << 16  # hashes turned into bits at once


def fingerprint(text: str | None) -> int:
    """Majority bits over the hashes of the shingles, as an unsigned number."""
    found = words(lowered(text))
    if not found:
        return 0
    shingles = [b" ".join(found)] if len(found) < SHINGLE_WORDS else list(
        map(b" ".join, zip(*(found[i:] for i in range(SHINGLE_WORDS)))))
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(shingles), CHUNK):
        part = shingles[start:start + CHUNK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in part), np.uint64, len(part))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    majority = np.packbits(2 * set_bits > len(shingles), bitorder="little")
    return int(majority.view(np.uint64)[0])


def covering_masks(radius: int = RADIUS, seed: int = SEED) -> list:
    """Signed 64-bit masks, one per table, such that any `radius` positions are all dropped by one."""
    vectors = np.random.default_rng(seed).permutation(np.arange(64) % (1 << (radius + 1)))
    masks = []
    for v in range(1, 1 << (radius + 1)):
        mask = sum(1 << i for i, x in enumerate(vectors) if bin(int(x) & v).count("1") % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def forest(prints: np.ndarray, radius: int) -> list:
    """Pairs that connect the fingerprints just as all links within `radius` do, one per node at most."""
    left = np.ones(len(prints), bool)
    out = []
    for root in range(len(prints)):
        if not left[root]:
            continue
        left[root] = False
        reached = [root]
        while reached:
            apart = np.bitwise_count((prints ^ prints[reached.pop()]).view(np.uint64))
            near = left & (apart <= radius)
            new = np.flatnonzero(near)
            left[new] = False
            reached.extend(new.tolist())
            out.extend((prints[root], prints[n]) for n in new)
    return out


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in column `print`, reduced to forests."""
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("bucket"))
                       for i, m in enumerate(covering_masks(radius))])
    placed = prints.select("print", F.explode(tables).alias("t")).select("print", "t.table", "t.bucket")
    sizes = placed.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    groups = (
        placed.join(sizes, ["table", "bucket"]).withColumn("parts", parts).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("table", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("print").alias("prints")).where("size(prints) > 1").select("prints")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["prints"]
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            pairs = [p for part in np.split(flat, ends[:-1]) for p in forest(part, radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in pairs], pa.int64()) for i in range(2)], names=["a", "b"])

    return groups.mapInArrow(compare, "a bigint, b bigint").distinct()


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and print (the fingerprint as a signed number) per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t) for t in batch["text"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], names=["doc_id", "print"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id %s, print bigint" % kind)


def components_of(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """print and component_id (smallest doc_id reachable) per distinct fingerprint."""
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    found = connected_components(links(nodes.select("print"), radius))
    joined = nodes.join(found, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    return joined.join(lowest, "component").select("print", "component_id")


def near_duplicates(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """doc_id, print and component_id for every row of `documents`."""
    work_root(documents.sparkSession)
    prints = fingerprints(documents).checkpoint()
    return prints.join(components_of(prints, radius), "print").select("doc_id", "print", "component_id")


def one_per_group(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id, all columns unchanged.

    Rows that share id and text are one document; rows that share only the id are told apart.
    """
    work_root(documents.sparkSession)
    key = free_name(documents, "key")
    keyed = documents.withColumn(key, F.struct(
        F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")))
    prints = fingerprints(keyed.select(F.col(key).alias("doc_id"), "text")).checkpoint()
    first = components_of(prints, radius).select(F.col("component_id").alias(key)).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
