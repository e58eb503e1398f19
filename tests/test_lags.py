"""Whole-history gaps: statistics and trend codes against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.lags import (
    daily_counts,
    dates_by_person,
    event_gaps,
    gap_rows,
    lag_summary,
    merged_summaries,
    time_lag_features,
    trend_code,
    trend_code_sql,
)

BASE = dt.date(2015, 1, 1)


def brute_force(dates):
    """Reference values straight from the definition: sort, diff, then code each gap pair."""
    ds = sorted(d for d in dates if d is not None)
    gaps = [(b - a).days for a, b in zip(ds, ds[1:])]
    if len(ds) < 2:
        return None, None, None, None, None
    mean = sum(gaps) / len(gaps)
    std = math.sqrt(sum((g - mean) ** 2 for g in gaps) / len(gaps))
    trend = None
    if len(ds) >= 3:
        codes = Counter(code(p, g) for p, g in zip(gaps, gaps[1:]))
        top = max(codes.values())
        trend = min(c for c, n in codes.items() if n == top)
    return mean, std, float(min(gaps)), float(max(gaps)), trend


def code(prev, gap):
    if prev == 0:
        return 0.0 if gap == 0 else 1.0
    r = (gap - prev) / prev
    if r < -0.75:
        return -1.0
    if r < -0.3333:
        return -0.5
    if r < 0.5:
        return 0.0
    if r < 3:
        return 0.5
    return 1.0


def stream_of(spark, rows):
    return spark.createDataFrame(rows, "person_id bigint, event_date date")


def random_rows(seed, persons=40):
    rnd = random.Random(seed)
    rows = []
    for p in range(persons):
        n = rnd.choice([0, 1, 2, 3, 5, 8, 20])
        spread = rnd.choice([1, 3, 30, 400])
        for _ in range(n):
            d = None if rnd.random() < 0.05 else BASE + dt.timedelta(days=rnd.randrange(spread))
            rows.append((p, d))
            if rnd.random() < 0.2:
                rows.append((p, d))  # a repeated row
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_stats_and_trend_match_brute_force(spark, seed):
    rows = random_rows(seed)
    got = {r["person_id"]: r for r in time_lag_features(stream_of(spark, rows), "t").collect()}
    by_person = {}
    for p, d in rows:
        by_person.setdefault(p, []).append(d)
    for p, dates in by_person.items():
        want = brute_force(dates)
        if p not in got:
            assert all(v is None for v in want)
            continue
        r = got[p]
        have = (r["t_time_lag_mean"], r["t_time_lag_std"], r["t_time_lag_min"], r["t_time_lag_max"],
                r["t_time_lag_rel_diff_most_freq"])
        for a, b in zip(have, want):
            assert (a is None and b is None) or abs(a - b) < 1e-9, (p, sorted(d for d in dates if d), have, want)


def test_literal_cut_and_zero_gaps(spark):
    assert code(3, 2) == -0.5
    # r = -0.75 exactly (4 then 1) is not below -0.75; r = 3 exactly (1 then 4) is the top code.
    pairs = [(3, 2), (0, 0), (0, 5), (4, 1), (5, 1), (1, 2), (1, 4), (2, 1), (2, 3)]
    df = spark.createDataFrame(pairs, "p int, g int")
    got = [tuple(r) for r in df.select(trend_code(F.col("p"), F.col("g")), F.expr(trend_code_sql("p", "g"))).collect()]
    want = [code(p, g) for p, g in pairs]
    assert want == [-0.5, 0.0, 1.0, -0.5, -1.0, 0.5, 1.0, -0.5, 0.5]
    assert got == [(w, w) for w in want]


def test_gap_rows_and_date_lists(spark):
    rows = random_rows(7, persons=15)
    s = stream_of(spark, rows)
    gaps = {}
    for r in event_gaps(s).collect():
        gaps.setdefault(r["person_id"], []).append(r["gap_days"])
    lists = {r["person_id"]: r["visit_dates"] for r in dates_by_person(s).collect()}
    by_person = {}
    for p, d in rows:
        by_person.setdefault(p, []).append(d)
    for p, dates in by_person.items():
        ds = sorted(d for d in dates if d is not None)
        want = sorted((b - a).days for a, b in zip(ds, ds[1:]))
        assert sorted(gaps.get(p, [])) == want
        assert lists[p] == ds


def test_a_hot_person_is_exact(spark):
    # One person with many rows on few dates: the compacted form must still give exact stats.
    rows = [(1, BASE + dt.timedelta(days=i % 7)) for i in range(5000)] + [(2, BASE), (2, BASE)]
    got = {r["person_id"]: r for r in time_lag_features(stream_of(spark, rows), "t").collect()}
    want = brute_force([d for p, d in rows if p == 1])
    r = got[1]
    assert abs(r["t_time_lag_mean"] - want[0]) < 1e-12 and abs(r["t_time_lag_std"] - want[1]) < 1e-9
    assert r["t_time_lag_rel_diff_most_freq"] == want[4]
    assert got[2]["t_time_lag_std"] == 0.0 and got[2]["t_time_lag_rel_diff_most_freq"] is None


def test_many_tables_at_once_equal_one_at_a_time(spark):
    from cohortlens.operators.lags import time_lag_features_many

    a, b = stream_of(spark, random_rows(11)), stream_of(spark, random_rows(12, persons=25))
    many = {r["person_id"]: r.asDict() for r in time_lag_features_many({"a": a, "b": b}).collect()}
    one = {}
    for name, s in (("a", a), ("b", b)):
        for r in time_lag_features(s, name).collect():
            one.setdefault(r["person_id"], {}).update(r.asDict())
    assert many.keys() == one.keys()
    for p, r in many.items():
        for k, v in r.items():
            w = one[p].get(k)
            assert (v is None and w is None) or abs(v - w) < 1e-12, (p, k, v, w)


@pytest.mark.parametrize("seed", [21, 22, 23])
def test_summaries_of_adjacent_periods_merge(spark, seed):
    rows = [r for r in random_rows(seed) if r[1] is not None]
    # Visits of one day may lie on both sides, as two periods can share a date.
    cuts = sorted(BASE + dt.timedelta(days=d) for d in random.Random(seed).sample(range(1, 60), 2))
    parts = [[], [], []]
    for i, (p, d) in enumerate(rows):
        k = sum(d > c for c in cuts)
        parts[k + (k < 2 and d == cuts[k] and i % 2)].append((p, d))
    whole, *later = [lag_summary(gap_rows(daily_counts(stream_of(spark, part)))) for part in parts]
    for summary in later:
        whole = merged_summaries(whole, summary)
    direct = lag_summary(gap_rows(daily_counts(stream_of(spark, rows))))
    assert sorted(map(str, whole.select(direct.columns).collect())) == sorted(map(str, direct.collect()))


def test_overlapping_periods_stop_the_job(spark):
    a, b = (lag_summary(gap_rows(daily_counts(stream_of(spark, [(1, BASE + dt.timedelta(days=d)) for d in days]))))
            for days in ((0, 5), (3, 9)))
    with pytest.raises(Exception, match="overlap"):
        merged_summaries(a, b).collect()
