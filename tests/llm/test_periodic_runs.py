"""Periodic runs against a comparison of every shift. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from cohortlens.llm import periodic_runs

DOCUMENTS = "doc_id bigint, text string, found string, n_words int"


def brute_force(found, min_words=12):
    runs = {}
    for period in range(1, len(found) // 2 + 1):
        at = 0
        while at + period < len(found):
            start = at
            while at + period < len(found) and found[at] == found[at + period]:
                at += 1
            if at + period - start >= max(min_words, 2 * period):
                runs.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def made_up_text(rng):
    def some(n, letters="ab"):
        return "".join(rng.choice(letters) for _ in range(n))

    kind, size = rng.randrange(5), rng.randrange(300)
    if kind == 0:
        return some(size)
    if kind == 1:
        return (some(rng.randrange(1, 90)) * 9)[:size]
    if kind == 2:  # short periods inside long ones
        part = "ab" * rng.randrange(50) + "a"
        return part * 3 + "b" * rng.randrange(40) + part * 2
    if kind == 3:  # Fibonacci words have as many runs as a text can hold
        last, word = "a", "ab"
        while len(word) < size:
            last, word = word, word + last
        return word[:size]
    part = some(rng.randrange(1, 130), "abcdefgh")
    return part * 2 + some(3) + part[::-1] * 2


def test_all_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(60):
        texts = [made_up_text(rng) for _ in range(6)]
        for text, got in zip(texts, periodic_runs.search([" ".join(t) for t in texts], 12)):
            expected = brute_force(text)
            assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == expected
            gone = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert got["collapsed"] == " ".join(w for i, w in enumerate(text) if i not in gone)


def test_one_word_all_over_is_one_run():
    (got,) = periodic_runs.search(["ha " * 300_000], 12)
    assert got["runs"] == [{"start": 0, "length": 300_000, "period": 1}] and got["collapsed"] == "ha"


def test_report_and_odd_rows(spark):
    menu = "home news shop " * 5
    texts = [(1, "so " + menu + "end"), (2, None), (2, ""), (None, "a b\x0bc"), (3, menu), (3, menu), (4, "É " * 11)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCUMENTS)
    rows = periodic_runs.run_report(docs).collect()

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    none = (0, None, None, None, None, sha(""))
    assert sorted([str(r.doc_id), *r[1:]] for r in rows) == sorted([
        ["1", 1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("so home news shop end"), 17],
        ["2", *none, sha(""), 0], ["2", *none, sha(""), 0], ["None", *none, sha("a b c"), 3],
        *[["3", 1, 0, 15, 3, 5000, sha("0,15,3\n"), sha("home news shop"), 15]] * 2,
        ["4", *none, sha(" ".join("É" * 11)), 11]], key=lambda r: r[0])
    assert periodic_runs.run_report(docs.where("false")).count() == 0


def test_collapse_keeps_other_texts(spark):
    docs = spark.createDataFrame([(1, "x\n" * 20, "f", 0), (2, "a  b\n", "f", 0), (3, None, "f", 0)], DOCUMENTS)
    clean = periodic_runs.collapse(docs)
    assert clean.columns == docs.columns and [r.text for r in clean.collect()] == ["x", "a  b\n", None]
