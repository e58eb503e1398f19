"""Tables above the size of one task are spread over more tasks, with the same results."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators import anchors
from cohortlens.operators.events import event_stream
from cohortlens.operators.lags import time_lag_features_many


def events(spark, n):
    """`n` conditions of 50 persons, made up for the test."""
    return spark.range(n).select(
        (F.col("id") % 50).alias("person_id"), F.col("id").alias("condition_occurrence_id"), F.col("id").alias("condition_concept_id"),
        F.date_add(F.lit("2019-01-01").cast("date"), (F.col("id") * 7 % 400).cast("int")).alias("condition_start_date"))


def test_tasks_follow_the_rows(spark, monkeypatch):
    stream = event_stream(events(spark, 1000), "condition_occurrence")
    found = stream.groupBy("person_id").agg(F.max("event_date").alias("anchor_date"))

    def results(hot):
        joined = anchors.attach_anchors(stream, found, hot=hot, n_rows=1000)
        lags = time_lag_features_many({"condition_occurrence": stream, "more": stream.where("person_id < 9")})
        return joined, sorted(map(tuple, joined.collect())), sorted(map(tuple, lags.collect()))

    _, *before = results(())
    monkeypatch.setattr(anchors, "ROWS_PER_TASK", 100)
    for hot in ((), ((3, 2),)):
        joined, *after = results(hot)
        assert after == before
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "10), REPARTITION_BY_NUM" in plan  # the session's setting is 4
