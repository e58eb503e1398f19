"""Archive round trips, separator scans and vector search against plain counterparts."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import separators, vectors, warc


def test_archives_give_back_every_page(spark, scratch):
    rows = [(1, "http://a/x y", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1"),
            (None, "u", "<p>one</p>"), (None, "u", "alone"), (1, "http://a/x y", "<p>one</p>")]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), scratch + "/out")
    got = warc.read_archives(spark, scratch + "/out").toPandas()
    assert len(got) == len(rows)
    kinds = sorted((str(i), k, str(r)) for i, k, r in zip(
        got.page_id.astype("Int64"), got.record_type, got.refers_to.astype("Int64")))
    assert kinds == sorted([("1", "response", "<NA>")] * 2 + [
        ("2", "revisit", "1"), ("3", "response", "<NA>"), ("4", "revisit", "3"), ("5", "response", "<NA>"),
        ("<NA>", "revisit", "1"), ("<NA>", "response", "<NA>")])
    page = got[got.page_id == 5].iloc[0]
    assert page.payload == "é\r\n\r\nWARC/1.1".encode() and page.payload_bytes == len(page.payload)
    assert page.payload_digest == base64.b32encode(hashlib.sha1(page.payload).digest()).decode()


def test_large_shares_give_several_archives(spark, scratch):
    rng = np.random.default_rng(8)
    # Letters drawn at random, so that records hardly shrink; a third of the pages are copies of one.
    pages = [(i, "u%d" % i, "common" * 90 if i % 3 == 0 else "".join(rng.choice(list("abcdefgh"), 40_000))) for i in range(600)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    warc.write_archives(frame, scratch + "/out", archive_bytes=1_500_000)
    files = [os.path.join(d, f) for d, _, names in os.walk(scratch + "/out") for f in names if f.startswith("part-")]
    assert len(files) > 3 and max(map(os.path.getsize, files)) < 3_000_000
    got = {r.page_id: (r.record_type, r.refers_to, r.payload) for r in warc.read_archives(spark, scratch + "/out").collect()}
    assert got == {i: ("revisit", 0, None) if i % 3 == 0 and i else ("response", None, html.encode()) for i, _, html in pages}


def test_no_pages_give_no_records(spark, scratch):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(pages, scratch + "/out")
    assert warc.read_archives(spark, scratch + "/out").count() == 0


def test_documents_span_blocks(spark, scratch):
    rng = np.random.default_rng(6)
    files = {"a": [5, 1, 30, 2, 9], "b": [64], "c": [3, 3]}
    expected = []
    for name, sizes in files.items():
        ids = np.concatenate([np.append(rng.integers(10, 90, n - 1), 7) for n in sizes]).astype("<u2")
        if name == "c":
            ids = np.append(ids, [8, 8]).astype("<u2")
        ids.tofile(os.path.join(scratch, name))
        starts = np.cumsum([0, *sizes])
        expected += [(name, i, int(starts[i]), n, True) for i, n in enumerate(sizes)]
    expected.append(("c", 2, 6, 2, False))
    open(os.path.join(scratch, "empty"), "wb").close()
    got = separators.document_lengths(spark, scratch, 7, block_tokens=8).collect()
    assert sorted((os.path.basename(r.file), r.document, r.start, r.n_tokens, r.closed) for r in got) == sorted(expected)


def test_top_k_matches_full_products(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_ROWS", 100)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(7)
    rows = rng.integers(-9, 9, (400, 5))
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + [(900, None), (901, [1] * 3), (None, [99] * 5)]
    frame = spark.createDataFrame(data, "vec_id bigint, vector array<bigint>")
    got = vectors.top_k(frame, F.col("vec_id") % 50 == 0, k=7).toPandas()
    for q in range(0, 400, 50):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        own = got[got.query_id == q].sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert vectors.top_k(frame.where("false"), F.lit(True)).count() == 0
