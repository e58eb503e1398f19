"""Counts in ranges per person against a comparison of every event with every range."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortlens.operators.ranges import count_in_ranges
from cohortlens.plans.event_jobs import events_in_person_ranges

START = dt.date(2020, 1, 1)


def frames(spark, events, ranges):
    events = spark.createDataFrame(events, "person_id bigint, event_date date")
    return events, spark.createDataFrame(ranges, "person_id bigint, first date, last date, note string")


def test_counts_match_brute_force(spark):
    rng = random.Random(4)

    def day():
        return None if rng.random() < 0.05 else START + dt.timedelta(days=rng.randrange(60))

    # Person 0 holds most events and ranges, person 5 has no events, person 6 no ranges.
    events = [(rng.choice([0, 0, 0, 1, 2, 3, 4, 6]), day()) for _ in range(600)]
    ranges = [(rng.choice([0, 0, 0, 1, 2, 3, 4, 5]), day(), day(), "x") for _ in range(200)]
    ranges += ranges[:20] + [(None, START, START + dt.timedelta(days=9), "nobody")]
    e, r = frames(spark, events, ranges)
    got = sorted(map(str, count_in_ranges(r, e, "first", "last").collect()))
    expected = r.sparkSession.createDataFrame(
        [(p, a, b, n, sum(q == p and d is not None and a is not None and b is not None and a < d < b for q, d in events))
         for p, a, b, n in ranges], "person_id bigint, first date, last date, note string, event_count bigint")
    assert got == sorted(map(str, expected.collect()))


def test_no_event_meets_a_range(spark):
    e, r = frames(spark, [(1, START)], [(1, START, START, "x")])
    many = e.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("k")
    wide = r.withColumn("note", F.explode(F.array_repeat("note", 5000)))
    counted = count_in_ranges(wide, many, "first", "last")
    assert counted.where("event_count = 0").count() == 5000
    plan = counted._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_totals_are_found_where_the_ranges_are(spark):
    e, r = frames(spark, [(i, START + dt.timedelta(days=1)) for i in range(50)],
                  [(i, START, START + dt.timedelta(days=i % 4), "x") for i in range(50)])
    counted = count_in_ranges(r, e, "first", "last")
    assert counted.groupBy("event_count").count().orderBy("event_count").collect() == [(0, 26), (1, 24)]
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # days, then days and ranges


def test_rows_without_a_person_or_an_end_count_nothing(spark):
    later = START + dt.timedelta(days=9)
    persons = [(i, START + dt.timedelta(days=1)) for i in range(9)]
    e, r = frames(spark, [*persons, (None, START + dt.timedelta(days=1)), (1, None)],
                  [(None, START, later, "nobody"), (1, None, later, "x"), (1, START, None, "x"), (1, None, None, None),
                   (1, later, START, "backwards"), (2, START, later, None), (2, START, later, None), (77, START, later, "no events")])
    counts = [c.event_count for c in count_in_ranges(r, e, "first", "last").collect() if c.event_count]
    assert counts == [1, 1]
    assert count_in_ranges(r, e, "first", "last").count() == 8
    assert count_in_ranges(r, e.limit(0), "first", "last").where("event_count = 0").count() == 8
    assert count_in_ranges(r.limit(0), e, "first", "last").count() == 0


def test_copies_of_an_exposure_are_one_range(spark, scratch):
    last = START + dt.timedelta(days=5)
    drugs = [(i, i % 7, START, last) for i in range(20)] * 2 + [(90, 1, None, last), (91, 1, START, None)]
    conditions = [(i, i % 5, START + dt.timedelta(days=i % 8)) for i in range(40)] * 2
    spark.createDataFrame(
        drugs, "drug_exposure_id bigint, person_id bigint, drug_exposure_start_date date, drug_exposure_end_date date",
    ).write.parquet(scratch + "/drug_exposure.parquet")
    spark.createDataFrame(
        conditions, "condition_occurrence_id bigint, person_id bigint, condition_start_date date",
    ).write.parquet(scratch + "/condition_occurrence.parquet")
    got = sorted(map(tuple, events_in_person_ranges(spark, scratch).collect()))
    assert got == [(i, i % 7, sum(p == i % 7 and START < d < last for _, p, d in conditions)) for i in range(20)]
