"""Counts and flags of categories, rows in windows and typed text, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import PERSON_SCHEMA, VISIT_SCHEMA, day, golden_tables

from cohortlens.plans import cohort_jobs, event_jobs, feature_jobs

OBSERVATIONS = [  # text made up to be hard to read
    (1, 1, " 12.9 ", "2019/02/30 10:15"), (2, 1, "n/a", "2020-01-01"), (3, 2, "", ""), (4, 2, None, None),
    (5, 2, "7", "yesterday"), (6, 3, "-3", " 2020-12-31 ")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("categories"))
    tables = {k: t for k, t in golden_tables(spark).items()}
    # Persons 1 and 2 have anchors at day 0; the kinds of visit are 1 (inpatient) and 2 (outpatient).
    tables["visit_occurrence"] = spark.createDataFrame(
        [(1, 1, 1, day(-400), 5), (2, 1, 2, day(-360), 6), (3, 1, 1, day(-359), 5), (4, 1, 1, day(0), 5), (5, 1, None, day(0), 7),
         (6, 2, 2, day(0), None), (7, 3, 2, day(0), 1), (8, 5, 2, day(0), 1)], VISIT_SCHEMA)
    tables["concept_set"] = tables["concept_set"].union(spark.createDataFrame(
        [("Inpatient", 1), ("Outpatient", 2), ("P / Q", 40), ("P / Q", 40)], "category string, concept_id bigint"))
    tables["procedure_occurrence"] = spark.createDataFrame(
        [(1, 1, 40, day(-360)), (2, 1, 40, day(180)), (3, 1, 40, day(181)), (4, 2, 40, day(0)), (5, 2, 40, day(0)), (6, 2, 41, day(0)),
         (7, 3, 40, None), (8, 4, 40, day(0))],
        "procedure_occurrence_id bigint, person_id bigint, procedure_concept_id bigint, procedure_date date")
    tables["observation"] = spark.createDataFrame(
        [(*o, 0, None, None) for o in OBSERVATIONS],
        "observation_id bigint, person_id bigint, observation_concept_id string, observation_date string, "
        "observation_type_concept_id bigint, value_as_number double, value_as_string string")
    # Born 60 and 80 years of 365 days before the anchor, and a day more.
    births = [dt.datetime.combine(day(-n), dt.time()) for n in (60 * 365, 80 * 365, 80 * 365 + 1)]
    tables["transfer_person"] = spark.createDataFrame(
        [(i + 70, 0, None, None, None, b, 0, 0) for i, b in enumerate(births)], PERSON_SCHEMA)
    tables["transfer_visit"] = spark.createDataFrame([(i, i, 1, day(0), 1) for i in (70, 71, 72)], VISIT_SCHEMA)
    for name, df in tables.items():
        df.write.parquet("%s/%s.parquet" % (folder, name))
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_condition_category_counts(spark, root):
    got = feature_jobs.condition_category_counts(spark, root)
    assert rows(got, "person_id", "time_window", "category", "row_count") == [
        (1, "past", "A", 1), (1, "present", "A", 1), (1, "present", "B", 2), (2, "present", "A", 1), (2, "present", "B", 1),
        (3, "present", "B", 1)]


def test_procedure_category_counts(spark, root):
    got = feature_jobs.procedure_category_counts(spark, root)
    assert rows(got, "person_id", "time_window", "category", "row_count") == [
        (1, "past", "P / Q", 1), (1, "present", "P / Q", 1), (2, "present", "P / Q", 2)]


def test_drug_class_flags(spark, root):
    assert rows(feature_jobs.drug_class_flags(spark, root), "person_id", "time_window", "category", "slug") == [
        (1, "present", "D", "d"), (5, "present", "D", "d")]


def test_visit_category_features(spark, root):
    names = ["visit_occurrence_%s_%s" % (n, w) for n in ("count_inpatient", "count_outpatient", "care_site_id_distinct_count")
             for w in ("past", "present")]
    assert rows(feature_jobs.visit_category_features(spark, root), "person_id", *names) == [
        (1, 1, 2, 1, 0, 2, 2), (2, 0, 0, 0, 1, 0, 0), (3, 0, 0, 0, 1, 0, 1), (4, 0, 0, 0, 0, 0, 0), (5, 0, 0, 0, 1, 0, 1)]


def test_observations_with_unreadable_text_are_set_aside(spark, root, scratch):
    got = event_jobs.observation_rows_parsed(spark, root, scratch + "/typed")
    assert {r.observation_id: (r.observation_concept_id, r.observation_date) for r in got.collect()} == {
        1: (12, dt.date(2019, 3, 2)), 3: (None, None), 4: (None, None), 6: (-3, dt.date(2020, 12, 31))}
    assert rows(spark.read.parquet(scratch + "/typed/quarantine"), "observation_id") == [(2,), (5,)]


def test_condition_events_in_window(spark, root):
    got = event_jobs.condition_events_in_window(spark, root)
    assert rows(got.where("person_id = 1"), "condition_occurrence_id", "time_window", "day_offset") == [
        (1, "past", -360), (2, "present", -359), (3, "present", 180)]


def test_ages_at_the_edges_of_the_middle_bin(spark, root):
    got = cohort_jobs.age_at_bin_edges(spark, root)
    assert rows(got, "cohort", "person_id", "age_days") == [("transfer_person", 70, 21900), ("transfer_person", 71, 29200)]
    assert got.select("age_bin").distinct().count() == 1
