"""Jobs over the hand-built cohort, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import golden_tables

from cohortlens import measures
from cohortlens.operators.anchors import last_visit_anchor, window_bounds
from cohortlens.operators.features import table_block
from cohortlens.plans import cohort_jobs, coverage_jobs, event_jobs, feature_jobs
from cohortlens.spec import DEFAULT_WINDOWS, EventTable, TableSpec


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cohort"))
    tables = golden_tables(spark)
    tables["procedure_occurrence"] = spark.createDataFrame(
        [], "procedure_occurrence_id bigint, person_id bigint, procedure_concept_id bigint, procedure_date date")
    tables["measurement"] = spark.createDataFrame(
        [], "measurement_id bigint, person_id bigint, measurement_concept_id bigint, measurement_date date")
    tables["observation"] = spark.createDataFrame(
        [(1, 1, "10.0", "2020-01-01"), (2, 1, "n/a", "2020-01-01"), (3, 2, "11", "")],
        "observation_id bigint, person_id bigint, observation_concept_id string, observation_date string")
    for name, df in tables.items():
        df.write.parquet("%s/%s.parquet" % (folder, name))
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_window_bounds(spark):
    anchors = last_visit_anchor(golden_tables(spark)["visit_occurrence"]).where("person_id = 1")
    got = {r["time_window"]: r for r in window_bounds(anchors, DEFAULT_WINDOWS).collect()}
    assert got["past"]["through_date"] == got["present"]["after_date"] == dt.date(2019, 1, 6)
    assert got["present"]["through_date"] == dt.date(2020, 6, 29)


def test_merged_blocks(spark, root):
    got = feature_jobs.merge_feature_blocks(spark, root)
    assert rows(got, "person_id", "condition_occurrence_count_past", "condition_occurrence_count_present",
                "drug_exposure_count_past", "drug_exposure_count_present") == [
        (1, 1, 2, 0, 2), (2, 0, 3, 0, 0), (3, 0, 1, 0, 0), (5, 0, 0, 0, 1)]


def test_concept_categories(spark, root):
    got = {r["concept_id"]: r["categories"] for r in feature_jobs.concept_categories(spark, root).collect()}
    assert got == {10: ["A"], 11: ["A", "B"], 20: ["B"]}


def test_deaths_at_the_ends_of_the_label_ranges_do_not_count(spark, root):
    got = cohort_jobs.death_counts_in_label_ranges(spark, root)
    assert rows(got, "person_id", "early_deaths", "late_deaths") == [
        (1, 1, 0), (2, 0, 0), (3, 0, 1), (5, 0, 0), (99, 0, 0)]


def test_count_in_fixed_range_is_open_at_both_ends(spark, root):
    got = event_jobs.count_in_fixed_range(spark, root, "2019-01-06", "2020-06-29")
    assert rows(got, "person_id", "condition_count") == [(1, 1), (2, 3), (3, 1), (4, 2)]


def test_count_by_concept(spark, root):
    got = event_jobs.count_by_concept(spark, root, 9, 12)
    assert rows(got, "concept_id", "row_count") == [(9, 0), (10, 5), (11, 1), (20, 3)]


def test_last_condition_flags(spark, root):
    name = "condition_occurrence_condition_concept_id_last_defined_%s_%s"
    got = feature_jobs.last_condition_flags(spark, root)
    # Person 2 has two conditions on the last day with one: the higher row id decides.
    assert rows(got, "person_id", name % ("a", "past"), name % ("a", "present"), name % ("b", "present")) == [
        (1, 1, 1, 1), (2, 0, 1, 0), (3, 0, 0, 1), (4, 0, 0, 0), (5, 0, 0, 0)]


def test_concept_set_coverage(spark, root, scratch):
    path = scratch + "/sets.txt"
    with open(path, "w") as f:
        f.write("name;id,id,id\nA, or a;10,11,10\nB;b;20\nunused;7\n")
    with pytest.warns(UserWarning, match="'unused' matches no row"):
        got = coverage_jobs.concept_set_coverage(spark, root, path)
    assert got.count() == 18
    assert rows(got.where("matching_rows > 0"), "category", "table_name", "set_ids", "used_ids", "matching_rows",
                "persons") == [("A, or a", "condition_occurrence", 2, 2, 6, 3), ("A, or a", "observation", 2, 1, 1, 1),
                               ("B;b", "condition_occurrence", 1, 1, 3, 3)]


def test_profile_counts(spark):
    # Four copies of one row, a person that is not registered, and a row lacking date and concept.
    rows = [(1, 7, 10, "2020-01-01")] * 4 + [(2, 8, None, "2020-01-01"), (3, 7, None, None), (4, 7, 11, None), (4, 7, 12, None)]
    conditions = spark.createDataFrame(rows, "condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint, "
                                             "condition_start_date string")
    persons = spark.createDataFrame([(7,), (9,)], "person_id bigint")
    got = event_jobs.profile_table(conditions, "condition_occurrence", persons)
    assert got.columns == ["table_name", *event_jobs.PROFILE_METRICS]
    assert tuple(got.first()) == ("condition_occurrence", 8, 3, 2, 3, 1)
    assert tuple(event_jobs.profile_table(conditions.where("false"), "condition_occurrence", persons).first())[1:] == (0,) * 5
    assert {r["condition_occurrence_id"]: r["copies"] for r in event_jobs.distinct_rows(conditions).where(
        "condition_occurrence_id < 4").collect()} == {1: 4, 2: 1, 3: 1}


def test_distinct_counts_of_many_values(spark):
    # Person 1 has half of 40,000 rows, each with an id of its own and every id twice.
    events = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 1, id) AS person_id", "id div 4 AS row_id", "date_sub(DATE'2020-01-01', int(id % 800)) AS event_date")
    anchors = events.select("person_id").distinct().selectExpr("person_id", "DATE'2020-01-01' AS anchor_date")
    counted = []
    for many in (True, False):
        spec = TableSpec("t", (measures.distinct("row_id", many), measures.rows()), EventTable("t", "event_date"))
        block = table_block(events.withColumn("_order", F.lit(0)), anchors, spec, DEFAULT_WINDOWS)
        counted.append(sorted(map(tuple, block.collect())))
    assert counted[0] == counted[1] and counted[0][0][0] == 1 and counted[0][0][1] + counted[0][0][3] == 10_000
    only = TableSpec("t", (measures.distinct("row_id", True),), EventTable("t", "event_date"))
    assert table_block(events.withColumn("_order", F.lit(0)), anchors, only, DEFAULT_WINDOWS).count() == len(counted[0])
