"""The risk model reaches the minimum of its loss; score ranking matches counting all pairs."""

from __future__ import annotations

import random

import numpy as np

from cohortlens.plans.risk_jobs import fit_risk_model, ranking_quality, score_discrimination, score_risk

COLUMNS = ("person_id bigint, anchor_date date, died_after_last_visit int, age_at_last_visit double, "
           "score_past bigint, constant bigint")


def cohort(spark, label):
    import datetime as dt

    r = random.Random(3)
    rows = [(i, dt.date(2020, 1, 1) if i % 9 else None, label(r, i), None if i % 7 == 0 else r.gauss(60, 10),
             r.randint(0, 5), 4) for i in range(300)]
    return spark.createDataFrame(rows, COLUMNS)


def test_risk_is_at_the_minimum_and_scores_other_cohorts(spark, scratch):
    features = cohort(spark, lambda r, i: r.choice([0, 0, 1, 2]))
    fit_risk_model(features, scratch)
    got = {r["person_id"]: (r["label"], r["risk"]) for r in score_risk(features, scratch).collect()}
    data = [r for r in features.orderBy("person_id").collect()]
    x = np.array([[np.nan if r[3] is None else r[3], r[4]] for r in data])
    z = np.nan_to_num(np.round((x - np.nanmean(x, axis=0)) / np.nanstd(x, axis=0), 4))
    keep = np.array([r["anchor_date"] is not None for r in data])
    z = np.hstack([np.ones((keep.sum(), 1)), z[keep]])
    y = np.array([float(r[2] == 1) for r in data])[keep]
    b = np.zeros(3)
    penalty = np.diag([0, 0.01, 0.01])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-z @ b))
        slope = z.T @ (p - y) / len(y) + penalty @ b
        b -= np.linalg.solve((z.T * (p * (1 - p))) @ z / len(y) + penalty, slope)
    ids = [r["person_id"] for r in data if r["anchor_date"] is not None]
    assert sorted(got) == ids
    assert np.allclose([got[i][1] for i in ids], 1 / (1 + np.exp(-z @ b)), atol=1e-6)
    assert abs(np.mean([v[1] for v in got.values()]) - y.mean()) < 1e-6
    assert score_risk(features.where("person_id < 10"), scratch).count() == 8


def test_equal_labels_give_that_label_as_risk(spark, scratch):
    for label in (0, 1):
        folder = "%s/%d" % (scratch, label)
        features = cohort(spark, lambda r, i: label)
        fit_risk_model(features, folder)
        assert {r["risk"] for r in score_risk(features, folder).collect()} == {float(label)}


def test_ranking_quality_counts_all_pairs(spark):
    r = random.Random(5)
    rows = [("s", float(r.randint(0, 6)), r.random() < 0.3) for _ in range(80)] + [("one class", 1.0, False)]
    got = {x["k"]: x["auc"] for x in ranking_quality(
        spark.createDataFrame(rows, "k string, value double, positive boolean"), ["k"]).collect()}
    pairs = [(a[1] > b[1]) + 0.5 * (a[1] == b[1]) for a in rows[:80] for b in rows[:80] if a[2] and not b[2]]
    assert abs(got["s"] - sum(pairs) / len(pairs)) < 1e-12 and got["one class"] is None


def test_ranking_adds_up_over_ranges_of_values(spark):
    rng = np.random.default_rng(4)
    n = 20_000
    values, positive = rng.permutation(n) // 2 / 7, rng.random(n) < 0.2
    frame = spark.createDataFrame(list(zip(["s"] * n, values.tolist(), positive.tolist())), "k string, value double, positive boolean")
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # ranges this small would form one part
    try:
        got = ranking_quality(frame, ["k"]).first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)
    low = np.sort(values[~positive])
    won = (np.searchsorted(low, values[positive]) + np.searchsorted(low, values[positive], "right")) / 2
    assert got.positives == positive.sum() and abs(got.auc - won.mean() / len(low)) < 1e-12


def test_every_score_is_ranked(spark, data_dir):
    got = score_discrimination(spark, data_dir + "/sf0.001").collect()
    assert {r["is_learned"] for r in got} == {True, False} and all(r["positives"] > 0 for r in got)
