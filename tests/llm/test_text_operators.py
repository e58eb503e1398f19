"""Operators on small texts made up for these tests: exact counterparts, odd rows and empty tables."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import licenses, mixing, packing, quality, simhash, toxicity
from cohortlens.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, row int"
PROSE = "the ship left the harbour and the crew sang of the sea while rain fell on the old town "


def frame(spark, texts, lang="en"):
    """Rows with the documents' columns and two more that share names with operator columns."""
    return spark.createDataFrame([(i, t, lang, "s%d" % (i or 0), 0, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, [(1, None), (2, ""), (3, "a b c"), (3, "a b c"), (None, PROSE * 400), (5, PROSE), (6, PROSE)])


def test_license_blocks_match_brute_force(spark):
    notice = "Licensed under\n the APACHE license, version 2.0"
    texts = [(1, PROSE * 3 + notice + " " + PROSE * 3), (2, "CC-BY cc by; All rights\nreserved"), (3, PROSE),
             (4, "licensed under the license version 2 0 " + PROSE)]
    rows = {r.doc_id: r for r in licenses.scan(frame(spark, texts)).collect()}
    assert [(p.word, p.label) for p in rows[2].places] == [(0, "cc-by"), (2, "cc-by"), (4, "reserved")]
    for i, text in texts:
        found, expected = licenses.license_words(text), set()
        for label, wanted in licenses.NOTICES:
            own, step = set(wanted.encode().split()), len(wanted.split())
            for at in range(0, max(len(found), 1), step):
                share = len(own & set(found[at:at + 2 * step])) / len(own)
                if share >= licenses.THRESHOLD:
                    expected.add((at, label, share))
        assert {(b.word, b.label, b.containment) for b in rows[i].blocks} == expected
    assert {b.label for b in rows[1].blocks} == {"apache"} and not rows[4].blocks


def test_a_long_notice_does_not_let_short_ones_match_scattered_words(spark):
    scattered = " ".join(w + " " + PROSE for w in "released under the mit license".split())
    notices = (("long", " ".join("w%d" % i for i in range(500))), ("mit", "released under the mit license"))
    docs = frame(spark, [(1, scattered), (2, PROSE + notices[1][1]), (3, PROSE + notices[0][1] + " " + PROSE)])
    got = {r.doc_id: {b.label for b in r.blocks} for r in licenses.scan(docs, notices).collect()}
    assert got == {1: set(), 2: {"mit"}, 3: {"long"}}


def test_masks_cover_every_set_of_radius_positions():
    masks = [m & (1 << 64) - 1 for m in simhash.covering_masks()]
    rng = np.random.default_rng(1)
    for _ in range(2000):
        bits = sum(1 << int(i) for i in rng.choice(64, 3, replace=False))
        assert any(not m & bits for m in masks)


def test_fingerprint_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 8)  # so that a small bucket is cut into parts
    rng = np.random.default_rng(2)
    prints = {int(x) for x in rng.integers(-2**63, 2**63 - 1, 40)}
    for x in list(prints)[:4]:
        for _ in range(40):
            x ^= 1 << int(rng.integers(0, 62))
            prints.add(x)
    links = simhash.links(spark.createDataFrame([(x,) for x in prints], "print bigint"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    group = {x: x for x in prints}
    while True:
        new = {x: min(group[y] for y in prints if bin((x ^ y) & (1 << 64) - 1).count("1") <= 3) for x in prints}
        if new == group:
            break
        group = new
    assert {x: got.get(x, x) for x in prints} == group


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_one_row_of_each_group_stays(spark, odd):
    kept = simhash.one_per_group(odd).select("doc_id", "text").collect()
    # The empty texts share fingerprint 0; the repeated row 3 and the equal texts 5 and 6 are one each.
    assert sorted(str(r.doc_id) for r in kept if r.doc_id is not None) == ["1", "3", "5"]


def test_pieces_rebuild_every_document(spark, odd):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    encoder = Tokenizer.from_file(path)
    hard = frame(spark, [(8, "It's ΣΣ é 100% <≮ ok x...  'tis\x1cthe end, don't!!")])
    rows = odd.where("doc_id > 3").union(hard).union(odd.where("doc_id < 3"))
    pieces = packing.pack(rows, path, longest=16).toPandas()
    for r in rows.collect():
        own = pieces[pieces.doc_id == r.doc_id].sort_values("start")
        ids = encoder.encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert b"".join(own.ids) == np.array(ids, "<u4").tobytes()
        assert all(n & (n - 1) == 0 and n <= 16 for n in own.length)
    assert pieces.sequence_id.is_unique


def test_ids_are_the_tokenizer_s_own():
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    encoder, known, rng = Tokenizer.from_file(path), packing.run_ids(path), np.random.default_rng(8)
    parts = ["“", "”", "‘", "’", "—", "…", "€", "。", "\u0301", "\u0338", "\u200d", "\u00a0", "👩", "ß", "Σ", "İ", "ı", "ɏ", "×", "÷", "À", "ǅ", "²", "한", "語", "é",
             "a", "B", "don't", "'s", "7", "42", ",", ".", "!", "=", "<", "|", ">", "'", '"', ")", "-", "_", " ", "\n", "\x1c",
             "<|endoftext|>", "<|startoftext|>", "endoftext"]
    texts = ["“Hello”, she said—well…!", "50€. 日本。)", *("".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(20_000))]
    for text, expected in zip(texts, encoder.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(packing.encode(text, known), "<u4").tolist() == expected.ids, repr(text)


def test_no_documents_give_no_pieces(odd):
    assert packing.pack(odd.where("false"), packing.tokenizer_file()).count() == 0


def test_raking_meets_its_targets(spark):
    cells = [(s, g, t, 1000) for s in "ab" for g in ("en", "fr") for t in ("x", "y")]
    goals = {"source": {"a": 0.6, "b": 0.4}, "lang": {"en": 0.7, "fr": 0.3}, "topic": {"x": 0.5, "y": 0.5}}
    raked = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens bigint"),
                        goals, fraction=0.4).toPandas()
    kept = raked.tokens * raked.probability
    assert raked.probability.between(0, 1).all() and kept.sum() == pytest.approx(3200, rel=0.01)
    for name, shares in goals.items():
        for value, share in shares.items():
            assert kept[raked[name] == value].sum() / kept.sum() == pytest.approx(share, abs=0.01)


def test_repeated_words_and_lines():
    text = "a b c d e f a b c d e\n\n  \na b c d e f a b c d e"
    words = text.encode().split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    assert quality.fixed_measures(text) == (22, 22, 0, 1, len(covered))
    assert quality.fixed_measures("é# <x>") == (2, 5, 3, 0, 0)


def test_quality_rules_reject_shouting_and_keep_prose(spark):
    rng = np.random.default_rng(3)
    words = PROSE.split()
    prose = [(i, " ".join(rng.permutation(words * 4)).capitalize() + ".") for i in range(30)]
    shout = [(99, " ".join(rng.permutation(words * 4)).upper().replace(" ", "!! "))]
    kept = {r.doc_id for r in quality.well_formed(frame(spark, prose + shout), quality.fit_references(
        frame(spark, prose + shout))).collect()}
    assert kept == set(range(30))


def test_nearest_examples_match_dense_vectors_of_whole_texts():
    rng = np.random.default_rng(3)
    vocabulary = np.array(["%s%s" % (a, b) for a in ("ban", "storm", "leak", "ovi", "zest") for b in ("ar", "ilen", "o", "umber")])
    chances = 1 / np.arange(1, 21) ** 1.5

    def text():
        return " ".join(rng.choice(vocabulary, rng.integers(0, 25), p=chances / chances.sum()))

    examples, queries = [text() for _ in range(700)], [text() for _ in range(60)]
    labels = [int("zest" in t) for t in examples]
    known = toxicity.TermNumbers()
    index = toxicity.ExampleIndex.build([(i, y, *known.counts(t)) for i, (t, y) in enumerate(zip(examples, labels))], {0: 1.0, 1: 1.0})

    # The same vectors, straight from the definition.
    counts = [Counter(x for w in t.split() for x in toxicity.word_terms(w)) for t in examples + queries]
    terms = sorted({t for c in counts[:700] for t in c})
    taught = [i for i in range(700) if counts[i]]
    factors = []
    for t in terms:
        a, b = (sum(t in counts[i] for i in taught if labels[i] == y) for y in (1, 0))
        n1, n0 = (sum(labels[i] == y for i in taught) for y in (1, 0))
        cells = [(a, (a + b) * n1), (b, (a + b) * n0), (n1 - a, (n1 + n0 - a - b) * n1), (n0 - b, (n1 + n0 - a - b) * n0)]
        ratio = 2 * sum(x * np.log(x * (n1 + n0) / e) for x, e in cells if x)
        factors.append((np.log((1 + n1 + n0) / (1 + a + b)) + 1) * ratio)
    dense = np.array([[(1 + np.log(c[t])) * f if c[t] else 0 for t, f in zip(terms, factors)] for c in counts])
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-300)

    numbers = toxicity.TermNumbers(index.hashes)
    found = [numbers.counts(q) for q in queries]
    vectors = [(t, w / max(np.sqrt(w @ w), 1e-300)) for t, w in ((t, (1 + np.log(n)) * index.factors[t]) for t, n in found)]
    for i, (rows, cosines) in enumerate(index.search(vectors, [7] * 60, k=9)):
        expected = dense[:700] @ dense[700 + i]
        expected[7] = 0  # the query's own example
        best = np.sort(expected)[::-1][:9]
        assert np.allclose(cosines, best[best > 1e-9], atol=1e-5)
        assert np.allclose(expected[index.ids[rows]], cosines, atol=1e-5) and 7 not in index.ids[rows]


def test_rare_telling_words_and_own_labels(spark):
    rng = np.random.default_rng(4)
    common = [a + b for a in "bcdfgklmnp" for b in ("anor", "ilet", "orem", "usaf")]
    rows = [(i, " ".join(rng.choice(common, 40)), 0) for i in range(300)]
    # Three toxic examples share two words of an invented language that nothing else has.
    rows += [(300 + i, " ".join([*rng.choice(common, 40), "qwyzzo", "vrixxu"]), 1) for i in range(3)]
    rows += [(400, rows[5][1].replace("a", "e"), 1), (500, " ".join([*rng.choice(common, 40), "qwyzzo vrixxu"]), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, docs.select("doc_id", "toxic"))).collect()}
    assert got[500].score >= toxicity.THRESHOLD and set(got[500].evidence) == {300, 301, 302}
    assert all(i not in got[i].evidence for i in got)
