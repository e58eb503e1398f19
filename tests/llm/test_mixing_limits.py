"""Mixing where some cells have too few tokens for their targets."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.llm import mixing

CELLS = "source string, lang string, topic string, tokens bigint"


def shares(raked, name):
    kept = raked.tokens * raked.probability
    return (kept.groupby(raked[name]).sum() / kept.sum()).to_dict()


def plain_raking(tokens, goals, fraction, rounds=500):
    """Probabilities by raking an array with one axis per dimension, each cell held at what it has."""
    most = tokens / tokens.sum() / fraction
    weight = tokens / tokens.sum()
    for _ in range(rounds):
        for axis, goal in enumerate(goals):
            others = tuple(a for a in range(3) if a != axis)
            scale = np.array(goal) / np.maximum(weight.sum(axis=others), 1e-300)
            weight = np.minimum(weight * np.expand_dims(scale, others), most)
    return weight / most


SIZES = {"source": {"a": 50, "b": 3}, "lang": {"en": 40, "fr": 5}, "topic": {"x": 60, "y": 2}}


def skewed_cells():
    return [(s, g, t, SIZES["source"][s] * SIZES["lang"][g] * SIZES["topic"][t] * (3 if (s, t) == ("a", "y") else 1))
            for s in "ab" for g in ("en", "fr") for t in "xy"]


def test_default_targets_keep_most_of_the_corpus(spark):
    cells = skewed_cells()
    raked = mixing.rake(spark.createDataFrame(cells, CELLS))
    tokens = np.array([c[3] for c in cells], float).reshape(2, 2, 2)
    goals = []
    for axis in range(3):
        held = tokens.sum(axis=tuple(a for a in range(3) if a != axis)) / tokens.sum()
        low, high = 0.0, 100.0  # the scale at which the capped shares add up to 1
        for _ in range(100):
            scale = (low + high) / 2
            goal = np.minimum(scale * held ** mixing.FLATTEN, held / mixing.FRACTION)
            low, high = (scale, high) if goal.sum() < 1 else (low, scale)
        goals.append(goal)
    expected = dict(zip([c[:3] for c in cells], plain_raking(tokens, goals, mixing.FRACTION).ravel()))
    got = raked.toPandas()
    for row in got.itertuples():
        assert row.probability == pytest.approx(expected[row.source, row.lang, row.topic], abs=0.02)
    assert (got.tokens * got.probability).sum() / got.tokens.sum() == pytest.approx(mixing.FRACTION, abs=0.03)
    for r in mixing.achieved_shares(raked).collect():
        assert r.target == pytest.approx(goals[mixing.DIMENSIONS.index(r.dimension)][
            list(SIZES[r.dimension]).index(r.value)], abs=1e-6)


def test_stated_targets_match_plain_raking(spark):
    cells = skewed_cells()
    goals = {"source": {"a": 0.9, "b": 0.1}, "lang": {"en": 0.8, "fr": 0.2}, "topic": {"x": 0.95, "y": 0.05}}
    got = mixing.rake(spark.createDataFrame(cells, CELLS), goals, 0.3).toPandas()
    tokens = np.array([c[3] for c in cells], float).reshape(2, 2, 2)
    expected = dict(zip([c[:3] for c in cells], plain_raking(tokens, [list(g.values()) for g in goals.values()], 0.3).ravel()))
    for row in got.itertuples():
        assert row.probability == pytest.approx(expected[row.source, row.lang, row.topic], abs=0.02)


def test_missed_targets_are_told(spark):
    frame = spark.createDataFrame([("a", "en", "x", 900), ("b", "fr", "x", 100)], CELLS)
    goals = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.9, "fr": 0.1}}
    with pytest.warns(UserWarning, match="misses its target"):
        raked = mixing.rake(frame, goals)
    shares_of = {(r.dimension, r.value): (r.target, r.share) for r in mixing.achieved_shares(raked).collect()}
    assert shares_of["source", "a"][0] == 0.5 and abs(shares_of["source", "a"][1] - 0.5) + abs(shares_of["lang", "en"][1] - 0.9) > 0.1


def test_a_topic_column_replaces_the_word_lists(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "en", "news"), (2, "license", "s", "en", None)],
                                 "doc_id bigint, text string, source string, lang string, subject string")
    assert {r.doc_id: r.mix.topic for r in mixing.weigh(docs, topic="subject").collect()} == {1: "news", 2: "unknown"}


def test_unreachable_targets_keep_what_they_can(spark):
    frame = spark.createDataFrame([("a", "en", "x", 900), ("b", "fr", "x", 100)], CELLS)
    goals = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.5, "fr": 0.5, "de": 1.0}}
    assert shares(mixing.rake(frame, goals).toPandas(), "source") == pytest.approx({"a": 0.5, "b": 0.5}, abs=0.005)


def test_few_cells_are_raked_in_few_stages(spark, monkeypatch):
    cells = spark.createDataFrame(
        [("s%d" % (i % 7), "l%d" % (i % 3), "t%d" % (i % 2), 10 + i * i) for i in range(42)],
        "source string, lang string, topic string, tokens bigint").repartition(4).checkpoint()
    context = spark.sparkContext
    found, stages = [], []
    for most in (mixing.BROADCAST_CELLS, 0):
        monkeypatch.setattr(mixing, "BROADCAST_CELLS", most)
        group = "raking-%d" % most
        context.setJobGroup(group, "raking")
        rows = mixing.rake(cells).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        found.append({(r.source, r.lang, r.topic): r.probability for r in rows})
        tracker = context.statusTracker()
        stages.append(len({s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds}))
    assert found[0] == pytest.approx(found[1]) and len(found[0]) == 42
    assert stages[0] < stages[1] / 2
