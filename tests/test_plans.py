"""Plan shape: no Python UDFs or cartesian products, pruned scans, pushed filters, one scan per table."""

from __future__ import annotations

import os
import re

import pytest

from cohortlens import measures
from cohortlens.operators.anchors import last_visit_anchor
from cohortlens.operators.categories import build_catalog
from cohortlens.operators.features import compute_table_block
from cohortlens.plans.feature_matrix import feature_matrix_from_folder
from cohortlens.sources.tables import load_dataset
from cohortlens.spec import DEFAULT_VOCABULARY, DEFAULT_WINDOWS, TableSpec, default_spec


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def matrix_plan(spark, root):
    res = feature_matrix_from_folder(spark, root, default_spec(with_time_lags=True))
    return plan_text(res.matrix)


def test_no_python_or_cartesian_operators(matrix_plan):
    for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in matrix_plan


def test_scans_read_only_used_columns_and_push_the_date_filter(matrix_plan):
    scans = [s for s in matrix_plan.split("\n") if "FileScan parquet" in s and "condition_occurrence" in s]
    assert scans
    for s in scans:
        read = re.search(r"FileScan parquet \[([^\]]*)\]", s).group(1)
        assert "condition_source_value" not in read and "condition_end_date" not in read
    assert any("IsNotNull(condition_start_date)" in s for s in scans)


def scans_of(plan: str, table: str) -> int:
    return sum(1 for s in plan.split("\n") if "FileScan parquet" in s and "/%s.parquet" % table in s)


def test_scan_count_does_not_grow_with_features(spark, root):
    t = load_dataset(spark, root, ("person", "visit_occurrence", "condition_occurrence"))
    t["concept_set"] = spark.read.parquet(root + "/concept_set.parquet")
    cat = build_catalog(spark, t["concept_set"])
    anchors = last_visit_anchor(t["visit_occurrence"])
    few = compute_table_block(t, anchors, TableSpec("condition_occurrence", (measures.rows(),)), DEFAULT_WINDOWS, cat,
                              hot=())
    many = compute_table_block(t, anchors, TableSpec("condition_occurrence", (measures.rows(),) + tuple(
        measures.any_in("condition_concept_id", c) for c in DEFAULT_VOCABULARY.condition_groups)),
        DEFAULT_WINDOWS, cat, hot=())
    assert scans_of(plan_text(few), "condition_occurrence") == scans_of(plan_text(many), "condition_occurrence") == 1
