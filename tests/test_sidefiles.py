"""Learned-weights and concept-set files: round trips and rejection of broken files."""

from __future__ import annotations

import pytest

from golden import golden_spec, golden_tables

from cohortlens.operators.scores import load_scores
from cohortlens.plans.feature_matrix import build_features
from cohortlens.sources.sidefiles import SideFileError, read_concept_set_lists, read_weights, write_weights
from cohortlens.spec import DEFAULT_WINDOWS


@pytest.fixture(scope="module")
def fitted(spark):
    t = golden_tables(spark)
    res = build_features(spark, t, t["concept_set"], t["score_term"], golden_spec(with_time_lags=False))
    return t, res


def write_lines(spark, lines, path):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)


def test_weights_round_trip_scores_the_same(spark, fitted, scratch):
    t, res = fitted
    path = scratch + "/score-weights"
    write_weights(res.weights, path)
    lines = sorted(r[0] for r in spark.read.text(path).collect())
    assert len(lines) == 6 and lines[0].startswith("Learned Test,past,0,")
    scores = load_scores(t["score_term"])
    back = read_weights(spark, path, scores, DEFAULT_WINDOWS)
    key = lambda r: (r["score"], r["time_window"], r["age_bin"], r["group_no"])
    assert sorted((key(r), round(r["weight"], 12)) for r in back.collect()) == \
        sorted((key(r), round(r["weight"], 12)) for r in res.weights.collect())
    again = build_features(spark, t, t["concept_set"], t["score_term"], golden_spec(with_time_lags=False),
                           weights=back)
    cols = ["person_id", "learned_test_past", "learned_test_present"]
    assert sorted(again.matrix.select(*cols).collect()) == sorted(res.matrix.select(*cols).collect())


@pytest.mark.parametrize("lines, message", [
    (["Learned Test,past,0,0.0,0.0", "Learned Test,past,1,1.0,0.0"], "lacks"),
    (["Learned Test,%s,%d,0.0" % (w, b) for w in ("past", "present") for b in (0, 1, 2)], "expected"),
    (["Learned Test,%s,%d,0.0,0.0" % (w, b) for w in ("past", "present") for b in (0, 1, 2)]
     + ["Learned Test,past,0,0.0,0.0"], "duplicate"),
    (["Learned Test,%s,%d,0.0,x" % (w, b) for w in ("past", "present") for b in (0, 1, 2)], "not a number"),
])
def test_broken_weights_files_are_rejected(spark, fitted, scratch, lines, message):
    t, _ = fitted
    path = scratch + "/w"
    write_lines(spark, lines, path)
    with pytest.raises(SideFileError, match=message):
        read_weights(spark, path, load_scores(t["score_term"]), DEFAULT_WINDOWS)


def test_concept_set_lists(spark, scratch):
    path = scratch + "/sets.txt"
    write_lines(spark, ["name;ids", "A;10,11", "B;11, 20,20", "C;"], path)
    got = sorted(tuple(r) for r in read_concept_set_lists(spark, path).collect())
    assert got == [("A", 10), ("A", 11), ("B", 11), ("B", 20)]


def test_score_names_with_commas_survive(spark, scratch):
    terms = [(name, 1, "A", None) for name in ("Heart, lungs", "Heart", "Heart, lungs, all")]
    scores = load_scores(spark.createDataFrame(terms, "score string, group_no int, category string, weight int"))
    rows = [(s.name, w.label, b, 1, len(s.name) + b / 10) for s in scores for w in DEFAULT_WINDOWS for b in range(3)]
    write_weights(spark.createDataFrame(rows, "score string, time_window string, age_bin int, group_no int, weight double"),
                  scratch + "/weights")
    back = read_weights(spark, scratch + "/weights", scores, DEFAULT_WINDOWS)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
