"""Toxicity scores by few toxic examples and with light terms kept apart, with words made up for the test."""

from __future__ import annotations

import numpy as np

from cohortlens.llm import toxicity


def texts(words, n, rng):
    return [" ".join(rng.choice(words, 30)) for _ in range(n)]


def test_a_rare_label_scores_as_high_as_a_frequent_one(spark):
    rng = np.random.default_rng(7)
    bad, good = (["%s%s" % (a, b) for a in "bcdfg" for b in ends] for ends in (("olk", "umz"), ("ane", "iro")))
    rows = [(i, t, int(i < 40)) for i, t in enumerate(texts(bad, 40, rng) + texts(good, 3960, rng))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(4)
    index = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), max_examples=40)
    assert index.votes.min() < 0.05
    numbers = toxicity.TermNumbers(index.hashes)

    def scores(some):
        return [s for s, _ in index.score_all(some, [None] * len(some), numbers)]

    assert min(scores(texts(bad, 20, rng))) > 0.8
    assert max(scores(texts(good, 20, rng))) < 0.1


def test_light_terms_count_in_full(monkeypatch):
    rng = np.random.default_rng(8)
    some = ["%s%s%s" % (a, b, c) for a in "bcdfg" for b in "aeiou" for c in ("lk", "mzor", "neta", "rolin")]
    examples, known = texts(some, 300, rng), toxicity.TermNumbers()
    found = []
    for share in (0, 0.04, 0.5, 1):
        monkeypatch.setattr(toxicity, "LIGHT", share)
        index = toxicity.ExampleIndex.build(
            [(i, int(i % 3 == 0), *known.counts(t)) for i, t in enumerate(examples)], {0: 1.0, 1: 1.0})
        numbers = toxicity.TermNumbers(index.hashes)
        found.append([s for s, _ in index.score_all(examples, list(range(300)), numbers)])
        assert bool(share) == bool(index.lengths.any())
    assert all(np.allclose(found[0], other, atol=1e-5) for other in found[1:])


def test_terms_are_counted_alike_after_the_word_table_starts_anew(monkeypatch):
    text = "harbour harbours harbour sea"
    once = toxicity.TermNumbers().counts(text)
    monkeypatch.setattr(toxicity, "CACHE_WORDS", 2)
    numbers = toxicity.TermNumbers()
    for other in (text, "old town rain", "", None, text):
        terms, times = numbers.counts(other)
    assert terms.tolist() == once[0].tolist() and times.tolist() == once[1].tolist() and times.sum() == 13
