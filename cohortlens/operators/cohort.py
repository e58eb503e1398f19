"""Per-person cohort columns: demographics, age at the anchor, age bin and the death label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.normalize import epoch_millis
from cohortlens.functions.persons import age_bin, age_in_years, birth_date, gender_flag

PERSON = "person_id"


def birth_dates(person: DataFrame) -> DataFrame:
    """(person_id, birth_date): from year/month/day parts, else the birth timestamp's date."""
    return person.select(PERSON, birth_date().alias("birth_date"))


def demographics(person: DataFrame, anchors: DataFrame) -> DataFrame:
    """Static matrix columns; `visit_end_date` holds the anchor in epoch milliseconds."""
    p = person.select(
        PERSON,
        gender_flag().alias("gender"),
        F.col("race_concept_id").cast("bigint").alias("race"),
        F.col("ethnicity_concept_id").cast("bigint").alias("ethnicity"),
        F.col("year_of_birth").cast("bigint").alias("year_of_birth"),
        F.col("month_of_birth").cast("bigint").alias("month_of_birth"),
    )
    return p.join(anchors, PERSON, "left").select(
        PERSON, "gender", "race", "ethnicity", "year_of_birth", "month_of_birth",
        epoch_millis("anchor_date").alias("visit_end_date"),
    )


def death_offsets(death: DataFrame, anchors: DataFrame) -> DataFrame:
    """(person_id, d): days from the anchor to each dated death row of an anchored person."""
    return (
        death.select(PERSON, F.col("death_date").cast("date").alias("death_date"))
        .where(F.col("death_date").isNotNull())
        .join(anchors, PERSON)
        .select(PERSON, F.datediff("death_date", "anchor_date").alias("d"))
    )


def _open(d, rng):
    return (d > F.lit(rng[0])) & (d < F.lit(rng[1]))


def death_counts(death: DataFrame, anchors: DataFrame, early=(0, 180), late=(180, 1000)) -> DataFrame:
    """(person_id, early_deaths, late_deaths) per anchored person; both ranges open at both ends."""
    counts = death_offsets(death, anchors).groupBy(PERSON).agg(
        F.count_if(_open(F.col("d"), early)).alias("early_deaths"),
        F.count_if(_open(F.col("d"), late)).alias("late_deaths"),
    )
    return anchors.select(PERSON).join(counts, PERSON, "left").select(
        PERSON,
        F.coalesce("early_deaths", F.lit(0)).cast("bigint").alias("early_deaths"),
        F.coalesce("late_deaths", F.lit(0)).cast("bigint").alias("late_deaths"),
    )


def mortality_label(death: DataFrame | None, anchors: DataFrame, early=(0, 180),
                    late=(180, 1000)) -> DataFrame:
    """(person_id, label) for anchored persons with a death row in a range: 1 if any death is
    early, else 2 if any is late. Persons without a row here have label 0."""
    if death is None:
        return anchors.select(PERSON, F.lit(None).cast("int").alias("label")).where(F.lit(False))
    d = F.col("d")
    return death_offsets(death, anchors).groupBy(PERSON).agg(
        F.min(F.when(_open(d, early), 1).when(_open(d, late), 2)).cast("int").alias("label")
    ).where(F.col("label").isNotNull())


def mortality_cohort(person: DataFrame, anchors: DataFrame, death: DataFrame | None,
                     early=(0, 180), late=(180, 1000)) -> DataFrame:
    """(person_id, anchor_date, age_at_last_visit, age_bin, died_after_last_visit), one row per
    person row. The label is 0 without anchor or death."""
    base = person.select(PERSON, birth_date().alias("birth_date")).join(anchors, PERSON, "left")
    labels = mortality_label(death, anchors, early, late)
    age = age_in_years("birth_date", "anchor_date")
    return base.join(labels, PERSON, "left").select(
        PERSON, "anchor_date",
        age.alias("age_at_last_visit"),
        age_bin(age).alias("age_bin"),
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("died_after_last_visit"),
    )
