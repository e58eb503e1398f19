"""Pooled column statistics and z-scoring of feature matrices.

Fitting is one global aggregate (partial per task, one tiny final merge) over the union of all
inputs. The result has one row per column, so it is brought to the driver and applied as
literal expressions in a single `select`: no join and no cross product with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pooled_stats(frames, columns) -> DataFrame:
    """(column_name, mean, std, n): mean and population std of non-null values over all inputs.

    A column with no value has null mean and std and n 0.
    """
    columns = list(columns)
    union = None
    for df in frames:
        part = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        union = part if union is None else union.unionByName(part)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias("m%d" % i), F.stddev_pop(c).alias("s%d" % i), F.count(c).alias("n%d" % i)]
    wide = union.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col("m%d" % i).alias("mean"),
                 F.col("s%d" % i).alias("std"), F.col("n%d" % i).cast("bigint").alias("n"))
        for i, c in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def merged_stats(first: DataFrame, second: DataFrame) -> DataFrame:
    """The stats of two sets of rows together, from the stats of each (column_name, mean, std, n).

    Squared deviations are moved to the common mean, so nothing is lost where the mean is large and the
    spread small. A column that only one side has, or has values of, keeps that side's stats.
    """
    both = first.alias("a").join(second.alias("b"), "column_name", "full")
    n, m, s = ([F.coalesce(F.col("%s.%s" % (side, c)), F.lit(0)) for side in "ab"] for c in ("n", "mean", "std"))
    total, apart = n[0] + n[1], m[1] - m[0]
    weight = n[1] / F.nullif(total, F.lit(0))
    spread = (n[0] * s[0] * s[0] + n[1] * s[1] * s[1]) / F.nullif(total, F.lit(0)) + apart * apart * weight * (1 - weight)
    one_sided = F.when(n[0] == 0, F.struct("b.mean", "b.std")).when(n[1] == 0, F.struct("a.mean", "a.std"))
    merged = F.coalesce(one_sided, F.struct((m[0] + apart * weight).alias("mean"), F.sqrt(spread).alias("std")))
    return both.select("column_name", merged.alias("m"), total.cast("bigint").alias("n")).select(
        "column_name", "m.mean", "m.std", "n")


def stats_dict(stats: DataFrame) -> dict:
    """{column: (mean, std)} from a stats frame; columns without stats are left out."""
    return {r["column_name"]: (r["mean"], r["std"]) for r in stats.collect()
            if r["mean"] is not None and r["std"] is not None}


def standardize(df: DataFrame, stats: dict, round_places: int | None = 4) -> DataFrame:
    """z = (x - mean) / std for each column with stats; others pass through unchanged.

    Null stays null, std 0 gives 0. With `round_places`, z is rounded half-to-even on
    z * 10^places, and -0.0 becomes 0.0.
    """
    scale = None if round_places is None else float(10 ** round_places)
    out = []
    for c in df.columns:
        if c not in stats:
            out.append(F.col(c))
            continue
        mean, std = stats[c]
        x = F.col(c).cast("double")
        if std == 0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(float(mean))) / F.lit(float(std))
            if scale is not None:
                z = F.rint(z * F.lit(scale)) / F.lit(scale)
        out.append((z + F.lit(0.0)).alias(c))
    return df.select(*out)


def shift_scale(df: DataFrame, shifts: dict) -> DataFrame:
    """(x - shift) / norm per listed column, unrounded; 0 when norm is 0."""
    return standardize(df, shifts, round_places=None)
