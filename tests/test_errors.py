"""Checks that stop a job early: missing tables or columns, unknown names."""

from __future__ import annotations

import pytest

from golden import golden_tables

from cohortlens import measures
from cohortlens.operators.anchors import last_visit_anchor
from cohortlens.operators.categories import build_catalog
from cohortlens.operators.features import compute_table_block
from cohortlens.sources.tables import MissingColumnError, MissingTableError, load_dataset
from cohortlens.spec import (
    DEFAULT_WINDOWS,
    TableSpec,
    TimeWindow,
    spec_from_dicts,
)


def test_person_and_visits_are_required_and_death_is_optional(spark, scratch):
    t = golden_tables(spark)
    with pytest.raises(MissingTableError):
        load_dataset(spark, scratch, ("person",))
    t["person"].write.parquet(scratch + "/person.parquet")
    t["visit_occurrence"].write.parquet(scratch + "/visit_occurrence.parquet")
    got = load_dataset(spark, scratch, ("death",))
    assert got["death"] is None and got["person"].count() == 5
    with pytest.raises(MissingTableError):
        load_dataset(spark, scratch, ("condition_occurrence",))


def test_missing_column_unknown_table_and_unknown_category(spark):
    t = golden_tables(spark)
    anchors = last_visit_anchor(t["visit_occurrence"])
    cat = build_catalog(spark, t["concept_set"])
    with pytest.raises(MissingColumnError):
        compute_table_block(t, anchors, TableSpec("condition_occurrence", (measures.distinct("no_such"),)),
                            DEFAULT_WINDOWS)
    with pytest.raises(ValueError, match="unknown or missing table"):
        compute_table_block(t, anchors, TableSpec("measurement", (measures.distinct("x"),)), DEFAULT_WINDOWS)
    with pytest.raises(ValueError, match="unknown category"):
        compute_table_block(t, anchors, TableSpec("condition_occurrence",
                                                  (measures.rows_in("condition_concept_id", "Nope"),)),
                            DEFAULT_WINDOWS, cat)
    with pytest.raises(ValueError, match="no concept sets"):
        compute_table_block(t, anchors, TableSpec("condition_occurrence",
                                                  (measures.rows_in("condition_concept_id", "A"),)),
                            DEFAULT_WINDOWS)


def test_spec_from_plain_dicts():
    spec = spec_from_dicts(
        [{"table": "drug_exposure", "measures": [{"measure": "total", "column": "quantity"},
                                                 {"measure": "any_in", "column": "drug_concept_id", "category": "D"}]}],
        [{"label": "recent", "after": -30, "through": 0}],
    )
    assert [m.name for m in spec.tables[0].measures] == ["quantity_sum", "drug_concept_id_exists_d"]
    assert spec.windows == (TimeWindow("recent", -30, 0),)
    with pytest.raises(ValueError, match="unknown measure"):
        measures.from_dict({"measure": "median", "column": "x"})
    with pytest.raises(ValueError, match="unknown table"):
        TableSpec("no_table", ()).descriptor
    with pytest.raises(ValueError, match="empty"):
        TimeWindow("bad", 5, 5)


def test_another_vocabulary_leaves_out_unknown_categories(spark):
    from dataclasses import replace

    from golden import golden_spec

    from cohortlens.plans.feature_matrix import build_features

    t = golden_tables(spark)
    sets = t["concept_set"].where("category <> 'B'")
    with pytest.raises(ValueError, match="unknown category"):
        build_features(spark, t, sets, spec=golden_spec())
    with pytest.warns(UserWarning, match="category 'B'"):
        res = build_features(spark, t, sets, spec=replace(golden_spec(), skip_unknown=True))
    assert "condition_occurrence_condition_concept_id_exists_a_past" in res.columns
    assert not any("_b_" in c for c in res.columns) and res.matrix.count() == 5


def test_validation_job_checks_the_folder(spark, data_dir, scratch):
    import os

    from cohortlens.plans.event_jobs import PROFILE_TABLES, validate_event_tables

    src = os.path.join(data_dir, "sf0.001")
    for name in ("person",) + PROFILE_TABLES:
        if name in ("visit_occurrence", "death"):
            continue
        df = spark.read.parquet("%s/%s.parquet" % (src, name))
        if name == "condition_occurrence":
            df = df.drop("condition_type_concept_id")
        df.write.parquet("%s/%s.parquet" % (scratch, name))
    with pytest.raises(MissingTableError):
        validate_event_tables(spark, scratch)
    spark.read.parquet(src + "/visit_occurrence.parquet").write.parquet(scratch + "/visit_occurrence.parquet")
    with pytest.raises(MissingColumnError, match="condition_type_concept_id"):
        validate_event_tables(spark, scratch)
    spark.read.parquet(src + "/condition_occurrence.parquet").write.mode("overwrite").parquet(
        scratch + "/condition_occurrence.parquet")
    got = {r["table_name"] for r in validate_event_tables(spark, scratch).collect()}
    assert "death" not in got and "condition_occurrence" in got


def test_work_root_uses_the_session_checkpoint_dir(spark):
    from cohortlens.session import run_folder, work_root

    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/job/")
