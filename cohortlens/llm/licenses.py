"""License scan: text blocks that contain the words of a license notice.

For each notice, documents are cut into overlapping blocks of twice its number of words, so that
it lies whole in some block whatever its line breaks, and long notices don't widen the search for
short ones. A block matches a notice if it holds at least `THRESHOLD` of the notice's distinct words. The join is exact and uses three filters:

- prefix: words are ordered by their frequency in the whole corpus, rarest first. A match must share
  one of the notice's first n - need + 1 words, so only blocks around those rare words are looked at;
- length: a block with fewer distinct notice words than needed can't match;
- position: the words after the first shared one must suffice, on both sides, for the overlap needed.

Besides, `PHRASES` finds places where a few words stand one after the other.

The notices are a fixed, small list that travels with the job. A null or empty text has no words and
no match. Repeated rows are scanned each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.texts import lowered, table

THRESHOLD = 0.9
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Sentences by which well-known licenses are recognised.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("gpl", "licensed under the gnu general public license version"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("mpl", "subject to the terms of the mozilla public license"),
)

# Every ASCII byte but digits and small letters separates words.
BETWEEN = bytes(c if c > 0x7F or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))


def license_words(text: str | None) -> list:
    return lowered(text).translate(BETWEEN).split()


def phrase_places(found: list, phrases: dict) -> list:
    """(first word, label) of every place where a phrase's words stand consecutively, in order."""
    line = b" %s " % b" ".join(found)
    out = []
    for phrase, label in phrases.items():
        wanted = b" %s " % phrase.encode()
        at, word, counted = line.find(wanted), 0, 0
        while at >= 0:
            word, counted = word + line.count(b" ", counted, at), at
            out.append((word, label))
            at = line.find(wanted, at + 1)
    return sorted(out)


class NoticeIndex:
    """Notices with their words in global frequency order, indexed by their prefixes."""

    def __init__(self, notices: tuple, frequency: dict, threshold: float):
        self.notices = []
        self.prefixes: dict = {}
        for label, text in notices:
            ordered = sorted(set(text.encode().split()), key=lambda w: (frequency.get(w, 0), w))
            need = ceil(threshold * len(ordered) - 1e-9)
            for word in ordered[:len(ordered) - need + 1]:
                self.prefixes.setdefault(word, []).append(len(self.notices))
            self.notices.append((label, ordered, need, len(text.split())))
        self.rank = {w: (frequency.get(w, 0), w) for _, ordered, _, _ in self.notices for w in ordered}

    def matches(self, found: list) -> list:
        """(first word of the block, label, containment) of every matching block."""
        if self.prefixes.keys().isdisjoint(found):
            return []
        pairs = set()
        for at, word in enumerate(found):
            for notice in self.prefixes.get(word, ()):
                step = self.notices[notice][3]
                start = at // step * step
                pairs.update((s, notice) for s in (start - step, start) if s >= 0)
        out = []
        shared_words: dict = {}
        for start, notice in sorted(pairs):
            label, ordered, need, step = self.notices[notice]
            if (start, step) not in shared_words:
                part = set(found[start:start + 2 * step])
                shared_words[start, step] = sorted(part & self.rank.keys(), key=self.rank.__getitem__)
            own = shared_words[start, step]
            if len(own) < need:
                continue
            places = {w: i for i, w in enumerate(own)}
            first = next((i for i, w in enumerate(ordered) if w in places), None)
            if first is None or min(len(ordered) - first, len(own) - places[ordered[first]]) < need:
                continue
            shared = sum(w in places for w in ordered)
            if shared >= need:
                out.append((start, label, shared / len(ordered)))
        return out


def word_frequencies(documents: DataFrame, wanted: frozenset) -> dict:
    """Occurrences of the `wanted` words over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(w for w in license_words(text) if w in wanted)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


def scan(documents: DataFrame, notices: tuple = NOTICES, phrases: dict | None = None,
         threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, n_words, places (word, label) and blocks (word, label, containment) for each row."""
    phrases = PHRASES if phrases is None else phrases
    wanted = frozenset(w for _, text in notices for w in text.encode().split())
    index = NoticeIndex(notices, word_frequencies(documents, wanted), threshold)
    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    block = pa.struct([("word", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [license_words(t) for t in batch["text"].to_pylist()]
            places = [[{"word": w, "label": x} for w, x in phrase_places(f, phrases)] for f in found]
            blocks = [[{"word": w, "label": x, "containment": c} for w, x, c in index.matches(f)] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, found), pa.int64()), pa.array(places, pa.list_(place)),
                 pa.array(blocks, pa.list_(block))], names=["doc_id", "n_words", "places", "blocks"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id %s, n_words bigint, places array<struct<word:bigint,label:string>>, "
        "blocks array<struct<word:bigint,label:string,containment:double>>" % kind)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document and where its license phrases stand."""
    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    best = F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))
    return scan(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "blocks.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))
