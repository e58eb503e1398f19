"""A caller's own tables in the whole matrix, by a key column of their own or through the visits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import day, golden_spec, golden_tables

from cohortlens import measures
from cohortlens.plans.feature_matrix import build_features
from cohortlens.sources.tables import MissingTableError
from cohortlens.spec import EventTable, FeatureSpec, Link, TableSpec

# Case numbers are visit ids of the hand-built cohort: 1 to 4 are person 1's, 5 to 7 person 2's.
BILLS = [(1, -400, 5), (1, -400, 5), (4, 0, None), (4, 10, 7), (6, -1, 2), (None, 0, 100), (77, 0, 100), (7, None, 100)]
# A register that calls the person `patient`.
CALLS = [(1, -1, "x"), (1, -3, "y"), (4, 0, "x"), (None, 0, "x")]


def largest(column):
    return measures.own(column + "_max", lambda inside: F.max(F.when(inside, F.col(column))), (column,))


@pytest.fixture(scope="module", params=[False, True])
def rows(spark, request):
    t = golden_tables(spark)
    t["bill"] = spark.createDataFrame([(c, day(d), u) for c, d, u in BILLS], "case_no bigint, billed_on date, units int")
    t["call"] = spark.createDataFrame([(p, day(d), r) for p, d, r in CALLS], "patient bigint, called date, reason string")
    bill = TableSpec("bill", (measures.total("units"), largest("units"), measures.distinct("case_no")),
                     EventTable("bill", "billed_on", person_column="case_no",
                                link=Link("visit_occurrence", "visit_occurrence_id")))
    call = TableSpec("call", (measures.rows(), measures.distinct("reason")), EventTable("call", "called", person_column="patient"))
    spec = golden_spec(with_time_lags=request.param)
    plain = build_features(spark, t, t["concept_set"], t["score_term"], spec)
    whole = build_features(spark, t, t["concept_set"], t["score_term"],
                           FeatureSpec((*spec.tables, bill, call), with_time_lags=request.param))
    assert whole.matrix.select(plain.matrix.columns).exceptAll(plain.matrix).isEmpty()
    return request.param, {r["person_id"]: r.asDict() for r in whole.matrix.collect()}


def col(rows, name):
    return tuple(rows[p][name] for p in (1, 2, 3, 4, 5))


def test_values_reach_the_person_through_the_visit(rows):
    lags, rows = rows
    assert col(rows, "bill_units_sum_past") == (10, 0, 0, 0, 0)
    assert col(rows, "bill_units_sum_present") == (7, 2, 0, 0, 0)
    assert col(rows, "bill_units_max_past") == (5, None, None, None, None)
    assert col(rows, "bill_units_max_present") == (7, 2, None, None, None)
    assert col(rows, "bill_case_no_distinct_count_present") == (1, 1, 0, 0, 0)
    if lags:  # gaps of person 1: 0, 400 and 10 days
        assert col(rows, "bill_time_lag_mean") == (410 / 3, None, None, None, None)


def test_values_by_an_own_person_column(rows):
    lags, rows = rows
    assert col(rows, "call_count_present") == (2, 0, 0, 0, 0)  # person 4 has no visit to count from
    assert col(rows, "call_reason_distinct_count_present") == (2, 0, 0, 0, 0)
    if lags:
        assert col(rows, "call_time_lag_max") == (2.0, None, None, None, None)


def test_link_to_a_missing_table(spark):
    t = golden_tables(spark)
    source = EventTable("drug_exposure", "drug_exposure_start_date", person_column="drug_exposure_id", link=Link("stay", "id"))
    with pytest.raises(MissingTableError, match="stay"):
        build_features(spark, t, spec=FeatureSpec((TableSpec("drug_exposure", (measures.rows(),), source),)))
