"""The whole-matrix feature summary agrees with the per-person values it summarizes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlens.operators.events import event_stream
from cohortlens.operators.lags import time_lag_features_many
from cohortlens.plans.feature_jobs import matrix_feature_summary, table_features
from cohortlens.sources.tables import load_dataset
from cohortlens.spec import default_spec


def test_summary_matches_the_features(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {(r["feature"], r["summary"]): r["value"] for r in matrix_feature_summary(spark, root).collect()}
    feats = table_features(spark, root)
    sums = feats.agg(*[F.sum(c).alias(c) for c in feats.columns if c != "person_id"]).first().asDict()
    totals = {f: v for (f, k), v in got.items() if k == "total"}
    assert totals and all(totals[f] == sums[f] for f in totals)
    assert got[("condition_occurrence_duration_present", "persons")] == \
        feats.where(F.col("condition_occurrence_count_present") > 0).count()
    flag = "condition_occurrence_condition_concept_id_exists_diabetes__plain__past"
    assert got[(flag, "persons")] == \
        feats.where(F.col("condition_occurrence_condition_concept_id_distinct_count_past") > 0).count()
    spec = default_spec()
    t = load_dataset(spark, root, [ts.table for ts in spec.tables])
    lags = time_lag_features_many({ts.table: event_stream(t[ts.table], ts.table) for ts in spec.tables})
    assert got[("drug_exposure_time_lag_mean", "persons")] == lags.where(F.col("drug_exposure_time_lag_mean").isNotNull()).count()
    codes = sum(v for (f, k), v in got.items() if f == "visit_occurrence_time_lag_rel_diff_most_freq")
    assert codes == lags.where(F.col("visit_occurrence_time_lag_rel_diff_most_freq").isNotNull()).count()
