"""Jobs for a second site, survival after the last visit, and the cross-validated model, on made-up persons."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortlens.plans import cohort_jobs, risk_jobs


def write_site(tables, folder, names):
    for name in names:
        df = tables[name]
        df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).coalesce(1).write.options(
            header=True, sep=";", lineSep="\r\n").csv("%s/%s.csv" % (folder, name))


def test_survival_curve(spark):
    # Of five persons one dies on day 2, one leaves on day 2, two die on day 5 and one leaves on day 9.
    exits = spark.createDataFrame([(0, 2, True), (0, 2, False), (0, 5, True), (0, 5, True), (0, 9, False), (1, 3, False)],
                                  "age_bin int, day int, died boolean")
    got = [tuple(r) for r in cohort_jobs.survival_curve(exits, ["age_bin"]).orderBy("day").collect()]
    assert got == [(0, 2, 5, 1, pytest.approx(0.8)), (0, 5, 3, 2, pytest.approx(0.8 / 3))]


def test_each_person_is_judged_by_the_other_folds(spark):
    rows = [(i, int(i % 3 == 0), [float(i % 7), float(i % 3 == 0) + i % 2]) for i in range(60)]
    inputs = spark.createDataFrame(rows, "person_id bigint, label int, x array<double>").select(
        "person_id", "label", array_to_vector("x").alias("features"))
    got = {r["person_id"]: r for r in risk_jobs.cross_validated(inputs).collect()}
    assert len(got) == 60 and all(r["fold"] == i % 5 for i, r in got.items())
    others = risk_jobs.fitted_on(inputs.where("person_id % 5 <> 2"))
    for r in others.transform(inputs.where("person_id % 5 = 2")).collect():
        assert got[r["person_id"]]["risk"] == pytest.approx(float(r["probability"][1]), abs=1e-9)
    one_label = risk_jobs.cross_validated(inputs.where("label = 1")).collect()
    assert {r["risk"] for r in one_label} == {1.0}
