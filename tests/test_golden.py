"""The whole feature job on the hand-built five-person cohort, value by value."""

from __future__ import annotations

import pytest

from golden import golden_spec, golden_tables

from cohortlens.plans.feature_matrix import build_features

PERSONS = (1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def result(spark):
    t = golden_tables(spark)
    res = build_features(spark, t, t["concept_set"], t["score_term"], golden_spec())
    rows = {r["person_id"]: r.asDict() for r in res.matrix.collect()}
    return res, rows


def col(rows, name):
    return tuple(rows[p][name] for p in PERSONS)


def approx(values, places=4):
    return tuple(None if v is None else round(v, places) for v in values)


def test_one_row_per_person_row(result):
    _, rows = result
    assert sorted(rows) == list(PERSONS)


def test_static_columns_and_label(result):
    _, rows = result
    assert col(rows, "gender") == (1, 0, None, 1, 0)
    assert approx(col(rows, "age_at_last_visit")) == (69.5945, 75.0493, 90.0603, None, 65.0438)
    assert col(rows, "visit_end_date") == (1577836800000, 1577836800000, 1577836800000, None, 1577836800000)
    assert col(rows, "died_after_last_visit") == (1, 0, 2, 0, 0)


def test_visit_windows(result):
    _, rows = result
    assert col(rows, "visit_occurrence_count_past") == (2, 0, 0, 0, 0)
    assert col(rows, "visit_occurrence_count_present") == (2, 3, 1, 0, 3)
    assert col(rows, "visit_occurrence_duration_past") == (400.0, 0.0, 0.0, 0.0, 0.0)
    assert col(rows, "visit_occurrence_duration_present") == (30.0, 5.0, 0.0, 0.0, 0.0)


def test_condition_windows(result):
    _, rows = result
    p = "condition_occurrence_"
    assert col(rows, p + "count_past") == (1, 0, 0, 0, 0)
    assert col(rows, p + "count_present") == (2, 3, 1, 0, 0)
    assert col(rows, p + "condition_concept_id_distinct_count_present") == (2, 2, 1, 0, 0)
    assert col(rows, p + "duration_past") == (360.0, 0.0, 0.0, 0.0, 0.0)
    assert col(rows, p + "duration_present") == (359.0, 1.0, -10.0, 0.0, 0.0)
    assert col(rows, p + "condition_concept_id_last_defined_past") == (10, None, None, None, None)
    assert col(rows, p + "condition_concept_id_last_defined_present") == (11, 10, 20, None, None)
    assert col(rows, p + "condition_concept_id_last_defined_b_past") == (0, 0, 0, 0, 0)
    assert col(rows, p + "condition_concept_id_last_defined_b_present") == (1, 0, 1, 0, 0)
    assert col(rows, p + "condition_concept_id_count_a_past") == (1, 0, 0, 0, 0)
    assert col(rows, p + "condition_concept_id_count_a_present") == (1, 1, 0, 0, 0)
    assert col(rows, p + "condition_concept_id_count_b_present") == (2, 1, 1, 0, 0)
    assert col(rows, p + "condition_concept_id_exists_a_present") == (1, 1, 0, 0, 0)


def test_truncated_sum(result):
    _, rows = result
    assert col(rows, "drug_exposure_quantity_sum_past") == (0, 0, 0, 0, 0)
    assert col(rows, "drug_exposure_quantity_sum_present") == (3, 0, 0, 0, 0)


def test_time_lags(result):
    _, rows = result
    v = "visit_occurrence_time_lag_"
    assert approx(col(rows, v + "mean")) == (133.3333, 2.5, None, None, 0.0)
    assert approx(col(rows, v + "std")) == (139.1242, 0.5, None, None, 0.0)
    assert col(rows, v + "min") == (30.0, 2.0, None, None, 0.0)
    assert col(rows, v + "max") == (330.0, 3.0, None, None, 0.0)
    assert col(rows, v + "rel_diff_most_freq") == (-1.0, -0.5, None, None, 0.0)
    c = "condition_occurrence_time_lag_"
    assert approx(col(rows, c + "mean")) == (180.3333, 0.5, None, 7.0, None)
    assert approx(col(rows, c + "std")) == (253.6156, 0.5, None, 0.0, None)
    assert col(rows, c + "min") == (1.0, 0.0, None, 7.0, None)
    assert col(rows, c + "max") == (539.0, 1.0, None, 7.0, None)
    assert col(rows, c + "rel_diff_most_freq") == (-1.0, 1.0, None, None, None)


def test_scores(result):
    _, rows = result
    assert col(rows, "fixed_test_past") == (5, 0, 0, 0, 0)
    assert col(rows, "fixed_test_present") == (3, 3, -2, 0, -2)
    assert approx(col(rows, "learned_test_past")) == (1.0, 0.0, 0.0, 0.0, 0.0)
    assert approx(col(rows, "learned_test_present")) == (0.5, 0.5, -1.0, 0.0, 0.0)


def test_learned_weights(result):
    res, _ = result
    got = {(r["time_window"], r["age_bin"], r["group_no"]): round(r["weight"], 6)
           for r in res.weights.collect()}
    assert got == {
        ("past", 0, 1): 0.0, ("past", 0, 2): 0.0, ("past", 1, 1): 1.0, ("past", 1, 2): 0.0,
        ("past", 2, 1): 0.0, ("past", 2, 2): 0.0,
        ("present", 0, 1): 0.0, ("present", 0, 2): 0.0, ("present", 1, 1): 0.5,
        ("present", 1, 2): 0.0, ("present", 2, 1): 0.0, ("present", 2, 2): -1.0,
    }


def test_column_order(result):
    res, _ = result
    cols = res.matrix.columns
    assert cols[:9] == ["person_id", "gender", "race", "ethnicity", "age_at_last_visit", "year_of_birth",
                        "month_of_birth", "visit_end_date", "died_after_last_visit"]
    # Each table block lists the windows in order, then its lag columns; scores close the row.
    assert cols.index("visit_occurrence_count_past") < cols.index("visit_occurrence_count_present")
    assert cols.index("visit_occurrence_duration_present") < cols.index("visit_occurrence_time_lag_mean")
    assert cols.index("visit_occurrence_time_lag_rel_diff_most_freq") < cols.index("condition_occurrence_count_past")
    assert cols[-4:] == ["fixed_test_past", "fixed_test_present", "learned_test_past", "learned_test_present"]


def test_without_death_table_learned_scores_are_left_out(spark):
    t = golden_tables(spark, with_death=False)
    res = build_features(spark, t, t["concept_set"], t["score_term"], golden_spec(with_time_lags=False))
    assert "died_after_last_visit" not in res.matrix.columns
    assert "learned_test_past" not in res.matrix.columns
    assert "fixed_test_past" in res.matrix.columns
    assert res.weights is None


def test_scaled_columns(result):
    res, _ = result
    scaled = set(res.scaled_columns)
    assert {"age_at_last_visit", "visit_end_date", "visit_occurrence_count_past",
            "condition_occurrence_time_lag_mean", "fixed_test_past", "learned_test_present"} <= scaled
    assert not {"gender", "condition_occurrence_condition_concept_id_last_defined_past",
                "condition_occurrence_condition_concept_id_exists_a_past",
                "condition_occurrence_time_lag_rel_diff_most_freq"} & scaled
