"""The whole matrix agrees with the single-purpose jobs on real tables.

Each of those jobs is checked against its reference SQL, so this ties the assembled matrix
(joins onto persons, defaults, score columns) to independently checked values.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import cohort_jobs, feature_jobs
from cohortlens.plans.jobs import run_feature_job
from cohortlens.spec import DEFAULT_WINDOWS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ctx(request, spark, data_dir):
    import tempfile

    root = os.path.join(data_dir, request.param)
    res = run_feature_job(spark, root, tempfile.mkdtemp(prefix="cohortlens-matrix-"))
    return spark, root, res


def same(a, b, cols):
    ra = sorted(tuple(r) for r in a.select(*cols).collect())
    rb = sorted(tuple(r) for r in b.select(*cols).collect())
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            assert (u is None and v is None) or (u is not None and v is not None and abs(u - v) < 1e-9), (x, y)


def test_visit_block(ctx):
    spark, root, res = ctx
    m = res.matrix
    mapping = {}
    for w in DEFAULT_WINDOWS:
        mapping["visit_occurrence_count_%s" % w.label] = "visit_count_%s" % w.label
        mapping["visit_occurrence_visit_concept_id_distinct_count_%s" % w.label] = \
            "visit_concept_distinct_count_%s" % w.label
        mapping["visit_occurrence_duration_%s" % w.label] = "visit_duration_%s" % w.label
    renamed = m.select("person_id", *[F.col(k).alias(v) for k, v in mapping.items()])
    same(renamed, feature_jobs.visit_window_features(spark, root), ["person_id", *mapping.values()])


def test_drug_and_measurement_blocks(ctx):
    spark, root, res = ctx
    drug = feature_jobs.drug_base_features(spark, root)
    same(res.matrix, drug, drug.columns)
    meas = feature_jobs.measurement_base_features(spark, root)
    same(res.matrix, meas, meas.columns)


def test_static_columns_and_label(ctx):
    spark, root, res = ctx
    demo = cohort_jobs.demographics(spark, root)
    same(res.matrix, demo, [c for c in demo.columns if c != "gender"])
    cohort = cohort_jobs.mortality_cohort(spark, root)
    same(res.matrix, cohort, ["person_id", "age_at_last_visit", "died_after_last_visit"])


def test_per_table_job_equals_matrix_blocks(ctx):
    spark, root, res = ctx
    blocks = feature_jobs.table_features(spark, root)
    assert len(blocks.columns) == 1 + 158
    m = res.matrix
    cols = blocks.columns
    ra = {r["person_id"]: r for r in m.select(*cols).collect()}
    rb = {r["person_id"]: r for r in blocks.collect()}
    assert ra.keys() == rb.keys()
    for p, r in rb.items():
        for c in cols:
            assert r[c] == ra[p][c], (p, c)
