"""Benchmark items in training texts against a comparison of every window. All texts are made up."""

from __future__ import annotations

import random

import pytest

from cohortlens.llm import contamination

ITEMS = "item_id bigint, text string"
DOCUMENTS = "doc_id bigint, text string, found string, n_words int"


def brute_force(text, items, window):
    found = contamination.plain_words(text)
    covered, names = set(), set()
    for name, item in items:
        own = contamination.plain_words(item)
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for place in range(len(found) - size + 1):
                if found[place:place + size] == own[at:at + size]:
                    covered.update(range(place, place + size))
                    names.add(name)
    return len(found), len(covered), sorted(str(n) for n in names if n is not None)


@pytest.mark.parametrize("block_words", [40, 500_000])
def test_hits_match_brute_force(spark, block_words):
    rng = random.Random(3)

    def words(n, letters="abc"):
        return " ".join(rng.choice(letters) for _ in range(n))

    items = [(i, words(rng.choice([1, 2, 3, 4, 5, 9, 14]), "abcd" if i % 3 else "ab")) for i in range(12)]
    items += [(None, words(6)), (3, "d d d d d"), (20, None), (21, ""), (22, items[0][1])]
    texts = [(i, words(rng.randrange(60), "abcdef" if i % 2 else "abc")) for i in range(40)]
    texts += [(None, "A,b;C a-b\nc"), (1, None), (1, None), (50, "d " * 3000), (51, "É, d D d d d!")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCUMENTS)
    rows = contamination.contamination(docs, spark.createDataFrame(items, ITEMS), 4, block_words).collect()
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in rows)
    assert got == sorted((str(i), *brute_force(t, items, 4)) for i, t in texts)


def test_long_spans_are_cut_and_covered_documents_go(spark):
    item = "Which of these seven rivers flows through the most countries on its way?"
    prose = "My Diary, page 1: it rained. " * 4
    texts = [(1, prose + item + " Tell me!"), (2, item), (3, prose), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCUMENTS)
    clean = contamination.decontaminate(docs, spark.createDataFrame([(1, item.upper())], ITEMS))
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: prose + "? Tell me!", 3: prose, 4: None, 5: ""}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 1)], DOCUMENTS)
    none = spark.createDataFrame([], ITEMS)
    assert [(r.n_words, r.n_hit, r["items"]) for r in contamination.contamination(docs, none).collect()] == [(3, 0, [])]
    assert contamination.contamination(docs.where("false"), none).count() == 0
    assert contamination.decontaminate(docs, none).collect() == docs.collect()
