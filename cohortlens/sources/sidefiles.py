"""Headerless side files: learned score weights, scaling statistics and concept-set lists.

weights: `score,window,age_bin,w1,...,wn` per learned score, window and age bin.
stats:   `column,mean,std`, or the column name alone when it has no stats.
counted stats: `column,n,mean,std`, which can be extended.
concept sets: a header line, then `name;id,id,...` per category.
Files are small and written as a single part with `coalesce(1)`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.scores import AGE_BINS


class SideFileError(ValueError):
    """A side file is incomplete or malformed."""


def _write_lines(lines: DataFrame, path: str) -> None:
    lines.coalesce(1).write.mode("errorifexists").text(path)


def write_weights(weights: DataFrame, path: str) -> None:
    """One line per learned score, window and age bin, weights in group order."""
    per = weights.groupBy("score", "time_window", "age_bin").agg(
        F.sort_array(F.collect_list(F.struct("group_no", "weight"))).alias("gw")
    )
    line = F.concat_ws(",", F.col("score"), F.col("time_window"), F.col("age_bin").cast("string"),
                       F.array_join(F.transform("gw", lambda x: x["weight"].cast("string")), ","))
    _write_lines(per.orderBy("score", "time_window", "age_bin").select(line.alias("value")), path)


def read_weights(spark: SparkSession, path: str, scores, windows) -> DataFrame:
    """(score, time_window, age_bin, group_no, weight) from a weights file, checked against the
    learned scores: every score, window and bin must appear once, with one weight per group."""
    learned = {s.name: s for s in scores if s.learned}
    raw = spark.read.text(path).where(F.trim("value") != "")
    # A score's name may hold commas, so lines are told apart by the names defined, longest first.
    score = F.coalesce(F.lit(None), *[F.when(F.col("value").startswith(n + ","), F.lit(n))
                                      for n in sorted(learned, key=len, reverse=True)])
    parts = F.split(F.substr("value", F.length("score") + 2), ",")
    rows = raw.withColumn("score", score).select(
        "score", parts[0].alias("time_window"), parts[1].try_cast("int").alias("age_bin"),
        F.slice(parts, 3, F.size(parts)).alias("ws"))
    # The shape is checked on the driver, over the lines of the defined scores only.
    rows = rows.where(F.col("score").isin(list(learned)))
    got = rows.select("score", "time_window", "age_bin", F.size("ws").alias("k")).collect()
    seen = {}
    for r in got:
        key = (r["score"], r["time_window"], r["age_bin"])
        if key in seen:
            raise SideFileError("duplicate weights line for %s" % (key,))
        seen[key] = r["k"]
    for name, s in learned.items():
        for w in windows:
            for b in AGE_BINS:
                key = (name, w.label, b)
                if key not in seen:
                    raise SideFileError("weights file lacks score %r, window %r, age bin %d" % key)
                if seen[key] != len(s.groups):
                    raise SideFileError("weights for %s have %d values, expected %d"
                                        % (key, seen[key], len(s.groups)))
    bad = rows.where(F.exists("ws", lambda x: x.try_cast("double").isNull())).limit(1).count()
    if bad:
        raise SideFileError("weights file has a value that is not a number")
    # Group numbers come from the definitions: position i of the list is the i-th group.
    group_nos = {name: [g.group_no for g in s.groups] for name, s in learned.items()}
    mapping = spark.createDataFrame(
        [(n, i + 1, g) for n, gs in group_nos.items() for i, g in enumerate(gs)],
        "score string, pos int, group_no int",
    )
    exploded = rows.where(F.col("score").isin(list(learned))).select(
        "score", "time_window", "age_bin", F.posexplode("ws").alias("p", "w")
    ).select("score", "time_window", "age_bin", (F.col("p") + 1).alias("pos"),
             F.col("w").cast("double").alias("weight"))
    return exploded.join(F.broadcast(mapping), ["score", "pos"]).select(
        "score", "time_window", "age_bin", "group_no", "weight"
    )


def write_counted_stats(stats: DataFrame, path: str) -> None:
    """`column,n,mean,std` per column, so that values of other sites can be added later."""
    _write_lines(stats.select(F.concat_ws(",", F.col("column_name"), F.col("n").cast("string"), *[
        F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("mean", "std")]).alias("value")), path)


def read_counted_stats(spark: SparkSession, path: str) -> DataFrame:
    """(column_name, mean, std, n) from a file of `write_counted_stats`."""
    numbers = "^(.*),([0-9]+),([^,]*),([^,]*)$"
    lines = spark.read.text(path).where(F.trim("value") != "")
    wrong = lines.where(~F.col("value").rlike(numbers)).first()
    if wrong is not None:
        raise SideFileError("not a line of column, count, mean and std: %r" % wrong["value"])
    name, n, mean, std = (F.regexp_extract("value", numbers, part) for part in range(1, 5))
    return lines.select(name.alias("column_name"), mean.try_cast("double").alias("mean"),
                        std.try_cast("double").alias("std"), n.cast("bigint").alias("n"))


def write_stats(stats: DataFrame, path: str) -> None:
    """`column,mean,std` per column, or the name alone when mean or std is null."""
    line = F.when(F.col("mean").isNull() | F.col("std").isNull(), F.col("column_name")).otherwise(
        F.concat_ws(",", "column_name", F.col("mean").cast("string"), F.col("std").cast("string"))
    )
    _write_lines(stats.select(line.alias("value")), path)


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """(column_name, mean, std) from a stats file; a line without exactly 3 fields has no stats."""
    parts = F.split(F.col("value"), ",")
    ok = F.size(parts) == 3
    return spark.read.text(path).where(F.trim("value") != "").select(
        F.trim(parts[0]).alias("column_name"),
        F.when(ok, parts[1].try_cast("double")).alias("mean"),
        F.when(ok, parts[2].try_cast("double")).alias("std"),
    )


def read_concept_set_lists(spark: SparkSession, path: str) -> DataFrame:
    """(category, concept_id) from a `name;id,id,...` file with a header line."""
    lines = spark.read.text(path)
    first = lines.limit(1).collect()
    header = first[0]["value"] if first else None
    body = lines.where(F.col("value") != F.lit(header)) if header is not None else lines
    # The ids follow the last semicolon, as a name may hold some too.
    name, ids = (F.regexp_extract("value", "^(.*);([^;]*)$", part) for part in (1, 2))
    return body.where(F.col("value").contains(";")).select(
        F.trim(name).alias("category"), F.explode(F.split(ids, ",")).alias("id")
    ).select("category", F.trim("id").try_cast("bigint").alias("concept_id")).where(
        F.col("concept_id").isNotNull()
    ).distinct()
