"""Whole-history time-lag jobs: gaps, gap statistics and trend codes per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.events import event_stream
from cohortlens.operators.lags import (
    daily_counts,
    event_gaps,
    gap_rows,
    lag_summary,
    merged_summaries,
    stats_of_summary,
    time_lag_features,
)
from cohortlens.plans.common import open_tables, person_rows
from cohortlens.session import run_folder

PERSON = "person_id"
STATS = ("mean", "std", "min", "max")


def lag_stats_on_persons(spark: SparkSession, root: str, table: str, suffixes=STATS) -> DataFrame:
    """Person rows with `<table>_time_lag_<suffix>` columns (null with too few dated rows)."""
    t = open_tables(spark, root, "person", table)
    lags = time_lag_features(event_stream(t[table], table), table)
    cols = ["%s_time_lag_%s" % (table, s) for s in suffixes]
    return person_rows(t).join(lags.select(PERSON, *cols), PERSON, "left")


def visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between each person's consecutive dated visits, one row per visit after the first."""
    v = open_tables(spark, root, "visit_occurrence")["visit_occurrence"]
    return event_gaps(event_stream(v, "visit_occurrence"))


def visit_time_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std, min and max of gaps between consecutive visits."""
    return lag_stats_on_persons(spark, root, "visit_occurrence")


def condition_time_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std, min and max of gaps between consecutive condition rows."""
    return lag_stats_on_persons(spark, root, "condition_occurrence")


def drug_time_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std, min and max of gaps between consecutive drug rows."""
    return lag_stats_on_persons(spark, root, "drug_exposure")


def measurement_time_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std, min and max of gaps between consecutive measurements."""
    return lag_stats_on_persons(spark, root, "measurement")


def procedure_time_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std, min and max of gaps between consecutive procedures."""
    return lag_stats_on_persons(spark, root, "procedure_occurrence")


def visit_time_lag_trend(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent relative change between consecutive visit gaps (lowest code on ties)."""
    return lag_stats_on_persons(spark, root, "visit_occurrence", ("rel_diff_most_freq",))


def condition_time_lag_trend(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent relative change between consecutive condition gaps."""
    return lag_stats_on_persons(spark, root, "condition_occurrence", ("rel_diff_most_freq",))


def visit_time_lag_update(spark: SparkSession, root: str, until: str = "2018-12-31") -> DataFrame:
    """Statistics and trend of visit gaps, brought up to date from a saved summary.

    A first run saves each person's summary of the visits up to a date. The update reads that and the
    later visits only, and saves the summary of both for the next one.
    """
    out = run_folder(spark, "visit_time_lag_update")
    t = open_tables(spark, root, "person", "visit_occurrence")
    visits = event_stream(t["visit_occurrence"], "visit_occurrence")
    earlier, later = visits.where(F.col("event_date") <= until), visits.where(F.col("event_date") > until)
    lag_summary(gap_rows(daily_counts(earlier))).write.parquet(out + "/until-%s" % until)
    saved = spark.read.parquet(out + "/until-%s" % until)
    merged_summaries(saved, lag_summary(gap_rows(daily_counts(later)))).write.parquet(out + "/now")
    lags = stats_of_summary(spark.read.parquet(out + "/now"), (), "visit_occurrence_time_lag_")
    return person_rows(t).join(lags, PERSON, "left")
