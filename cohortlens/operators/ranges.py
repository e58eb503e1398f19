"""Counting events inside date ranges that are given per person, several and overlapping.

No event is ever compared with a range. Events are counted per person and day, and a running total
over each person's days tells how many lie up to a date. A range's count is the difference of two such
totals. Ranges join the days in one shuffle by person, and their totals are found and subtracted there.
A person has at most one row per calendar day however many events they have, and the ranges of a person
with very many are spread over several tasks, so one test patient's history overfills none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.anchors import hot_persons, spread

PERSON = "person_id"


def running_totals(days: DataFrame, *keys: str) -> DataFrame:
    """`days` (*keys, _day, _n, ...) with `_through`: the sum of `_n` up to each row's day."""
    return days.withColumn("_through", F.sum("_n").over(Window.partitionBy(*keys).orderBy("_day")))


def count_in_ranges(ranges: DataFrame, events: DataFrame, after: str, before: str, name: str = "event_count",
                    hot: tuple | None = None, n_rows: int = 0) -> DataFrame:
    """`ranges` with the number of the person's events with `after` < event_date < `before`.

    `ranges` has person_id and the two date columns, `events` is an event stream. Both ends are open,
    as in the label ranges of deaths. A range that lacks an end counts nothing, and neither does one
    that ends before it starts. Rows of `ranges` stay as they are, repeated ones too.

    `hot` lists the persons with very many ranges, as found by `hot_persons` (which runs here when it is
    None). `n_rows`, if known, is the number of ranges and events and decides over how many tasks they are spread.
    """
    columns, keys = ranges.columns, [PERSON]
    daily = events.where("person_id is not null and event_date is not null").groupBy(
        PERSON, F.col("event_date").alias("_event_day")).agg(F.count("*").alias("_n"))
    hot = hot_persons(ranges.select(PERSON)) if hot is None else hot
    if hot:
        keys.append("_salt")
        splits = F.broadcast(ranges.sparkSession.createDataFrame(list(hot), "person_id bigint, _splits bigint"))
        n = F.coalesce("_splits", F.lit(1))
        ranges = ranges.join(splits, PERSON, "left").select(*columns, F.pmod(F.xxhash64(*columns), n).alias("_salt"))
        daily = daily.join(splits, PERSON, "left").select(
            PERSON, "_event_day", "_n", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("_salt"))

    rows = spread(ranges.withColumn("_n", F.lit(0)).unionByName(daily, allowMissingColumns=True), n_rows, *keys)
    is_range = F.col("_event_day").isNull()
    # Totals up to the first day and up to the day before the last. If no day lies between, both are of the first day.
    ends = F.array(after, F.when(F.col(before) > F.col(after), F.date_sub(before, 1)).otherwise(F.col(after)))
    days = rows.withColumn("_range_no", F.when(is_range, F.monotonically_increasing_id())).withColumn(
        "_day", F.explode(F.when(is_range, ends).otherwise(F.array("_event_day"))))
    # The two rows of a range differ only in their totals.
    kept = [F.max(c).alias(c) for c in columns if c != PERSON]
    return running_totals(days, *keys).where("_range_no is not null").groupBy(*keys, "_range_no").agg(
        *kept, (F.max("_through") - F.min("_through")).alias(name)).select(*columns, name)
