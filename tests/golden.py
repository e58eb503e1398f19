"""A five-person cohort built by hand, sitting on the window, label and tie boundaries.

Every event date is a day offset from 2020-01-01, the anchor of everyone with a visit. The
records are invented for the tests. Categories: A = {10, 11} and B = {11, 20} on conditions,
D = {30} on drugs. One fixed score ([A] -> 5, [B, D] -> -2) and one learned score ([A], [B, D]).
"""

from __future__ import annotations

import datetime as dt

ANCHOR = dt.date(2020, 1, 1)


def day(offset):
    return None if offset is None else ANCHOR + dt.timedelta(days=offset)


PERSON_SCHEMA = ("person_id bigint, gender_concept_id bigint, year_of_birth bigint, month_of_birth bigint, "
                 "day_of_birth bigint, birth_datetime timestamp, race_concept_id bigint, "
                 "ethnicity_concept_id bigint")
PERSONS = [
    (1, 8532, 1950, 6, 15, None, 1, 2),
    (2, 8507, 1945, None, None, None, 1, 2),
    (3, None, None, None, None, dt.datetime(1930, 1, 1, 8, 30), None, None),
    (4, 8532, 1990, 1, 1, None, 3, 4),
    (5, 0, 1955, 1, 1, None, 3, 4),
]

VISIT_SCHEMA = ("visit_occurrence_id bigint, person_id bigint, visit_concept_id bigint, "
                "visit_start_date date, care_site_id bigint")
VISITS = [(1, 1, -400), (2, 1, -360), (3, 1, -30), (4, 1, 0), (5, 2, -5), (6, 2, -2), (7, 2, 0),
          (8, 3, 0), (9, 5, 0), (10, 5, 0), (11, 5, 0), (12, 5, None), (13, 99, 0)]

CONDITION_SCHEMA = ("condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint, "
                    "condition_start_date date, condition_type_concept_id bigint")
CONDITIONS = [(1, -360, 10), (1, -359, 20), (1, 180, 11), (1, 181, 10), (2, -1, 20), (2, -1, 10),
              (2, 0, None), (3, 10, 20), (4, 0, 10), (4, 7, 10)]

DRUG_SCHEMA = ("drug_exposure_id bigint, person_id bigint, drug_concept_id bigint, "
               "drug_exposure_start_date date, quantity double")
DRUGS = [(1, -10, 30, 2.9), (1, -9, 31, 1.9), (5, 0, 30, None)]

DEATH_SCHEMA = "person_id bigint, death_date date, death_type_concept_id bigint, cause_concept_id bigint"
DEATHS = [(1, 179), (2, 180), (3, 181), (5, 0)]

CONCEPT_SETS = [("A", 10), ("A", 11), ("B", 11), ("B", 20), ("D", 30)]
SCORE_TERMS = [("Fixed Test", 1, "A", 5), ("Fixed Test", 2, "B", -2), ("Fixed Test", 2, "D", -2),
               ("Learned Test", 1, "A", None), ("Learned Test", 2, "B", None),
               ("Learned Test", 2, "D", None)]


def golden_tables(spark, with_death: bool = True) -> dict:
    """The fixture as DataFrames keyed by table name, plus concept_set and score_term."""
    visits = [(i, p, 9202, day(o), 1) for i, p, o in VISITS]
    conditions = [(i + 1, p, c, day(o), 9201) for i, (p, o, c) in enumerate(CONDITIONS)]
    drugs = [(i + 1, p, c, day(o), q) for i, (p, o, c, q) in enumerate(DRUGS)]
    deaths = [(p, day(o), 1, None) for p, o in DEATHS]
    out = {
        "person": spark.createDataFrame(PERSONS, PERSON_SCHEMA),
        "visit_occurrence": spark.createDataFrame(visits, VISIT_SCHEMA),
        "condition_occurrence": spark.createDataFrame(conditions, CONDITION_SCHEMA),
        "drug_exposure": spark.createDataFrame(drugs, DRUG_SCHEMA),
        "death": spark.createDataFrame(deaths, DEATH_SCHEMA) if with_death else None,
        "concept_set": spark.createDataFrame(CONCEPT_SETS, "category string, concept_id bigint"),
        "score_term": spark.createDataFrame(SCORE_TERMS, "score string, group_no int, category string, weight int"),
    }
    return out


def golden_spec(with_time_lags: bool = True):
    from cohortlens import measures
    from cohortlens.spec import FeatureSpec, TableSpec

    c = "condition_concept_id"
    return FeatureSpec(
        tables=(
            TableSpec("visit_occurrence", (measures.rows(), measures.days_since_first())),
            TableSpec("condition_occurrence", (measures.rows(), measures.distinct(c), measures.days_since_first(), measures.last(c),
                                               measures.last_in(c, "B"), measures.rows_in(c, "A"),
                                               measures.rows_in(c, "B"), measures.any_in(c, "A"))),
            TableSpec("drug_exposure", (measures.total("quantity"),)),
        ),
        with_time_lags=with_time_lags,
    )
