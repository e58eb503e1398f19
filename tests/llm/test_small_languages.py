"""Documents of small languages under the quality rules, with words made up for the test."""

from __future__ import annotations

import numpy as np

from cohortlens.llm import quality


def corpus(spark, sizes):
    """60-word documents, as many of each language as `sizes` says, each language with words of its own."""
    rng = np.random.default_rng(6)
    rows = []
    for lang, n in sizes.items():
        own = ["".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(40)]
        rows += [(len(rows) + i, " ".join(rng.choice(own, 60)), lang) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(4)


def test_small_languages_keep_their_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "LANGUAGE_WORDS", 600)
    docs = corpus(spark, {"aa": 3000, "bb": 12, "cc": 3})
    references = quality.fit_references(docs)
    assert references.langs == ["aa", "bb"]  # both bb and cc have under a hundredth of the words
    kept = {r.lang: r["count"] for r in quality.well_formed(docs, references).groupBy("lang").count().collect()}
    assert kept == {"aa": 3000, "bb": 12, "cc": 3}
    judged = quality.judge(docs.where("lang = 'bb'"), references)
    assert judged.where("word_distance < 0.5").count() == 12


def test_distances_match_full_histograms(spark):
    docs = corpus(spark, {"aa": 30, "bb": 20})
    references = quality.fit_references(docs)
    full = references.histograms(np.arange(len(references.common) + 1))
    text = docs.first().text + " unseen words"
    found = [references.common.get(w, len(references.common)) for w in text.encode().split()]
    own = np.append(np.bincount(found, minlength=len(references.common) + 1), 0)
    assert np.isclose(references.distances(text)[1], quality.jensen_shannon(own, full).min())
