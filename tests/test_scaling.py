"""Pooled statistics, z-scores with half-to-even rounding, and the stats file round trip."""

from __future__ import annotations

import math

import pytest

from cohortlens.operators.scaling import pooled_stats, shift_scale, standardize, stats_dict
from cohortlens.plans.scaling_jobs import extend_stats
from cohortlens.sources.sidefiles import read_counted_stats, read_stats, write_counted_stats, write_stats

SCHEMA = "person_id bigint, x double, k double, e double"


def frames(spark):
    a = spark.createDataFrame([(1, 1.0, 0.0, None), (2, 2.0, None, None)], SCHEMA)
    b = spark.createDataFrame([(3, None, 0.0, None), (4, 6.0, 0.0, None)], SCHEMA)
    return a, b


def test_pooled_population_std_over_several_inputs(spark):
    stats = {r["column_name"]: r for r in pooled_stats(frames(spark), ["x", "k", "e"]).collect()}
    assert stats["x"]["mean"] == 3.0 and abs(stats["x"]["std"] - 2.160246899469287) < 1e-12
    assert stats["x"]["n"] == 3
    assert stats["k"]["mean"] == 0.0 and stats["k"]["std"] == 0.0 and stats["k"]["n"] == 3
    assert stats["e"]["mean"] is None and stats["e"]["std"] is None and stats["e"]["n"] == 0


def test_standardize_rounds_and_guards(spark):
    a, b = frames(spark)
    st = stats_dict(pooled_stats([a, b], ["x", "k", "e"]))
    assert "e" not in st
    za = {r["person_id"]: r for r in standardize(a, st).collect()}
    zb = {r["person_id"]: r for r in standardize(b, st).collect()}
    assert (za[1]["x"], za[2]["x"], zb[3]["x"], zb[4]["x"]) == (-0.9258, -0.4629, None, 1.3887)
    assert (za[1]["k"], za[2]["k"], zb[4]["k"]) == (0.0, None, 0.0)
    assert za[1]["e"] is None


def test_half_to_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.00015,), (0.00025,), (-0.00001,)], "x double")
    got = [r[0] for r in standardize(df, {"x": (0.0, 1.0)}).collect()]
    assert got == [0.0001, 0.0002, 0.0]
    assert math.copysign(1.0, got[2]) == 1.0  # -0.0 is written as 0.0


def test_shift_scale_is_unrounded(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    got = [r[0] for r in shift_scale(df, {"x": (0.0, 3.0)}).collect()]
    assert got[0] == 1.0 / 3.0 and got[1] is None


def test_stats_file_round_trip(spark, scratch):
    st = pooled_stats(frames(spark), ["x", "k", "e"])
    path = scratch + "/features-std.stats"
    write_stats(st, path)
    lines = sorted(r[0] for r in spark.read.text(path).collect())
    assert lines[0] == "e" and lines[1].startswith("k,0.0,0.0")
    back = stats_dict(read_stats(spark, path))
    assert back == stats_dict(st)


def test_stats_line_without_three_fields_has_no_stats(spark, scratch):
    path = scratch + "/stats"
    spark.createDataFrame([("x,1.0,2.0",), ("y",), ("z,1.0",), ("w,1,2,3",)], "value string") \
        .coalesce(1).write.text(path)
    assert stats_dict(read_stats(spark, path)) == {"x": (1.0, 2.0)}


def test_merged_stats_equal_a_fit_of_all_rows(spark, scratch):
    # Large values that differ little, a column with one value, one that only the last site has, an empty one.
    sites = [[(1e9 + i, 7.0 if i == 1 else None, None, None) for i in range(5)],
             [(1e9 + 0.5, None, None, None)], [(None, None, 3.0, None), (1e9 - 2, None, 5.0, None)]]
    frames = [spark.createDataFrame(s, "a double, b double, `c, d` double, e double") for s in sites]
    names = frames[0].columns
    write_counted_stats(pooled_stats(frames[:1], names), scratch + "/1")
    extend_stats(spark, scratch + "/1", frames[1], scratch + "/2")
    extend_stats(spark, scratch + "/2", frames[2], scratch + "/3")
    got = {r["column_name"]: tuple(r)[1:] for r in read_counted_stats(spark, scratch + "/3").collect()}
    values = [1e9 + i for i in range(5)] + [1e9 + 0.5, 1e9 - 2]
    mean = sum(v - 1e9 for v in values) / 7
    std = (sum((v - 1e9 - mean) ** 2 for v in values) / 7) ** 0.5
    assert got["a"] == (pytest.approx(1e9 + mean, rel=1e-15), pytest.approx(std, rel=1e-6), 7)
    assert got["b"] == (7.0, 0.0, 1) and got["c, d"] == (4.0, 1.0, 2) and got["e"] == (None, None, 0)
