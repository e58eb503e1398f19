"""Exact top-k search by inner product with block-at-a-time pruning.

Candidates are dealt into parts of bounded size and queries into groups; each pair of the two is one
unit of work. Within a part, vectors with alike leading components lie together, in blocks that store
the largest and smallest value of each component. Their weighted sum bounds every score in a block.
A query takes the blocks by falling bound, scores them whole, and stops when the next bound is below
its k-th best score. The parts' best rows then merge into the query's k best.

Vectors that are null, hold a null or a non-finite component, or have a null id take no part. A query
only meets vectors of its own length and never a row with its own id. Equal scores go to the smaller id.
Repeated candidates count each. Scores outside the 64-bit range are held at its ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.texts import table
from cohortlens.session import work_root

K = 10
PART_ROWS = 16_384
QUERY_ROWS = 1024
BLOCK_ROWS = 128
SCALE = 1024


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Components times `scale`, rounded down."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def search_block_max(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list:
    """(query id, vec id, score) of each query's k best rows, by falling score and then id."""
    most = max(1, int(np.abs(queries.astype(float)).max())) * max(1, int(np.abs(rows.astype(float)).max())) * rows.shape[1]
    if most < 1 << 53:
        queries, rows = queries.astype(float), rows.astype(float)
    else:
        queries, rows = queries.astype(object), rows.astype(object)
    lead = np.abs(rows).argmax(axis=1) if most < 1 << 53 else np.zeros(len(rows), int)
    order = np.lexsort((ids, rows[np.arange(len(rows)), lead] > 0, lead))
    rows, ids = rows[order], ids[order]
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    highs, lows = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    out = []
    for q, own, bound in zip(queries, query_ids, bounds):
        best_ids, best = np.empty(0, np.int64), np.empty(0, rows.dtype)
        for block in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[block] < best[-1]:
                break
            part = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores, found = rows[part] @ q, ids[part]
            fits = found != own
            if len(best) == k:
                fits &= scores >= best[-1]
            best_ids, best = np.append(best_ids, found[fits]), np.append(best, scores[fits])
            rank = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[rank], best[rank]
        out += [(int(own), int(i), min(max(int(s), -(1 << 63)), (1 << 63) - 1)) for i, s in zip(best_ids, best)]
    return out


def top_k(vectors: DataFrame, queries: Column, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows for each row of `vectors` where `queries` holds.

    `vectors` has vec_id and a column `vector` of whole numbers.
    """
    work_root(vectors.sparkSession)
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).withColumn(
        "size", F.size("vector")).where("size > 0").checkpoint()
    counts = known.agg(F.count("*"), F.count_if(queries)).first()
    parts, groups = -(-counts[0] // PART_ROWS) or 1, -(-counts[1] // QUERY_ROWS) or 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    mine = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = known.where(queries).select("size", mine.alias("group"), "vec_id", "vector", every(parts).alias("part"))
    offered = known.select("size", own.alias("part"), "vec_id", "vector", every(groups).alias("group"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            sides = [(np.stack(t["vector"].to_pandas().to_numpy()), t["vec_id"].to_numpy()) for t in (left, right)]
            found = search_block_max(*sides[0], *sides[1], k)
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                        names=["query_id", "vec_id", "score"])

    keys = ["size", "part", "group"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        run, "query_id bigint, vec_id bigint, score bigint")
    # At most k rows a part and query meet here.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best inner products with every other vector, for each id divisible by 100."""
    rows = table(spark, folder, "embeddings").where(F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    return top_k(rows.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")), F.col("vec_id") % 100 == 0)
