"""Cohort jobs: anchors, window bounds, demographics, birth dates, ages and death labels.

Each function takes the Spark session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.persons import age_bin, age_in_years
from cohortlens.operators.anchors import last_visit_anchor as anchors_from, window_bounds as bounds_of
from cohortlens.operators.cohort import birth_dates, death_counts, death_offsets, demographics as demo_of
from cohortlens.operators.cohort import mortality_cohort as cohort_of
from cohortlens.plans.common import anchors_of, open_tables
from cohortlens.spec import DEFAULT_WINDOWS

PERSON = "person_id"


def last_visit_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Each person's latest non-null visit start date: the anchor of every window."""
    return anchors_of(open_tables(spark, root, "visit_occurrence"))


def window_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dates bounding each window around each anchor (after, through]."""
    return bounds_of(anchors_of(open_tables(spark, root, "visit_occurrence")), DEFAULT_WINDOWS)


def demographics(spark: SparkSession, root: str) -> DataFrame:
    """Gender flag, race, ethnicity, birth year and month, and the anchor in epoch ms."""
    t = open_tables(spark, root, "person", "visit_occurrence")
    return demo_of(t["person"], anchors_of(t))


def birth_date(spark: SparkSession, root: str) -> DataFrame:
    """Birth date from year, month and day parts, else from the birth timestamp."""
    return birth_dates(open_tables(spark, root, "person")["person"])


def mortality_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Anchor, age at anchor, age bin and the three-way death label per person."""
    t = open_tables(spark, root, "person", "visit_occurrence", "death")
    return cohort_of(t["person"], anchors_of(t), t["death"])


def death_counts_in_label_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Death rows per anchored person strictly inside the early and the late label ranges."""
    t = open_tables(spark, root, "visit_occurrence", "death")
    return death_counts(t["death"], anchors_of(t))


def label_counts_by_age_bin(spark: SparkSession, root: str) -> DataFrame:
    """Persons per age bin and death label (the null bin is its own group)."""
    c = mortality_cohort(spark, root)
    return c.groupBy("age_bin", "died_after_last_visit").agg(F.count(F.lit(1)).alias("persons"))


def survival_curve(exits: DataFrame, keys: list) -> DataFrame:
    """The Kaplan-Meier estimate per `keys` from one row per person: keys, `day` of leaving and `died`.

    Rows per day on which someone dies: how many died, how many were still there, and the share that
    outlives the day. Persons are first counted per day, so the running totals pass over days only.
    """
    days = exits.groupBy(*keys, "day").agg(F.count("*").alias("leaving"), F.count_if("died").alias("deaths"))
    later, earlier = Window.partitionBy(*keys).orderBy(F.desc("day")), Window.partitionBy(*keys).orderBy("day")
    there = days.withColumn("at_risk", F.sum("leaving").over(later)).where("deaths > 0")
    return there.select(*keys, "day", "at_risk", "deaths",
                        F.product(1 - F.col("deaths") / F.col("at_risk")).over(earlier).alias("survival"))


def survival_after_last_visit(spark: SparkSession, root: str) -> DataFrame:
    """The survival curve after the last visit for each age bin.

    Everyone is followed until the latest visit of the extract; who has not died by then leaves alive.
    Deaths up to the day of the last visit are taken for errors and ignored.
    """
    t = open_tables(spark, root, "person", "visit_occurrence", "death")
    anchors = anchors_of(t)
    end = anchors.agg(F.max("anchor_date")).first()[0]
    persons = cohort_of(t["person"], anchors, None).where("anchor_date is not null and age_bin is not null").select(
        PERSON, "age_bin", F.datediff(F.lit(end).cast("date"), "anchor_date").alias("followed"))
    deaths = death_offsets(t["death"], anchors).where("d > 0").groupBy(PERSON).agg(F.min("d").alias("d"))
    died = F.coalesce(F.col("d") <= F.col("followed"), F.lit(False))
    exits = persons.join(deaths, PERSON, "left").select(
        "age_bin", F.when(died, F.col("d")).otherwise(F.col("followed")).alias("day"), died.alias("died"))
    return survival_curve(exits, ["age_bin"])


def age_at_bin_edges(spark: SparkSession, root: str) -> DataFrame:
    """Persons of the main and the transfer cohort who are exactly 60 or 80 years of 365 days old at
    their anchor: both belong to the middle age bin."""
    t = open_tables(spark, root, "person", "visit_occurrence", "transfer_person", "transfer_visit")
    found = None
    for cohort, visits in (("person", "visit_occurrence"), ("transfer_person", "transfer_visit")):
        age = F.datediff("anchor_date", "birth_date")
        years = age_in_years("birth_date", "anchor_date")
        part = birth_dates(t[cohort]).join(anchors_from(t[visits]), PERSON).where(age.isin(60 * 365, 80 * 365)).select(
            F.lit(cohort).alias("cohort"), PERSON, age.alias("age_days"), years.alias("age_at_last_visit"),
            age_bin(years).alias("age_bin"))
        found = part if found is None else found.unionByName(part)
    return found
