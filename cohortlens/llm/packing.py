"""Packing tokenized documents into sequences by their binary length.

Each document is cut into full sequences and, for the rest, one piece for each power of two in its
length. Every piece is a sequence of its own: none holds two documents and none needs padding.
Equal lengths share a bucket, so a training batch takes sequences of one bucket.

A document's tokens are the tokenizer's ids and one end-of-document id. A null or empty text has
that id alone. Repeated rows are packed each. No row needs another, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.texts import table

SEQUENCE_TOKENS = 4096
END_ID = 2
CACHE_WORDS = 1_000_000

BLANKS = "\t\n\v\f\r"
# Runs of a word that can be encoded apart. A token ends between a letter or digit and an ASCII sign. It may
# go on between other signs and ASCII ones, as at the end of “Hello”, so there is no cut there. The letters
# are the Latin ones but İ, whose small form ends in a sign.
RUN = re.compile(r"[^!-/:-@\[-`{-~]*[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ](?=[!-/:-@\[-`{-~])|.+", re.DOTALL)


class RunIds(dict):
    """Ids of each word and of its runs, as little-endian 32-bit numbers; encoded when first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        runs = RUN.findall(word)
        if len(runs) > 1:
            ids = b"".join([self[r] for r in runs])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


_LOADED: dict = {}


def run_ids(path: str) -> RunIds:
    """The runs encoded so far by this Python process with the tokenizer at `path`."""
    if path not in _LOADED:
        _LOADED[path] = RunIds(path)
    return _LOADED[path]


def encode(text: str | None, ids: RunIds) -> bytes:
    """Ids of a whole text. A token ends at every blank, so each word is encoded by itself."""
    text = text or ""
    for blank in BLANKS:
        text = text.replace(blank, " ")
    return b"".join(map(ids.__getitem__, text.split(" ")))


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Full sequences first, then the powers of two in the rest, largest first."""
    rest = tokens % longest
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.array([longest] * (tokens // longest) + powers, np.int64)


def pack(documents: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, bucket and ids.

    `longest` must be a power of two. `tokenizer` is a file that every executor can open. `ids` holds
    little-endian unsigned 32-bit numbers.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two, not %d" % longest)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = run_ids(tokenizer)
        for batch in batches:
            rows, starts, lengths, totals, ids = [], [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                data = encode(text, known) + end
                cut = piece_lengths(len(data) // 4, longest)
                at = np.cumsum(cut) - cut
                rows += [row] * len(cut)
                totals += [len(data) // 4] * len(cut)
                starts.append(at)
                lengths.append(cut)
                ids += [data[4 * a:4 * (a + n)] for a, n in zip(at.tolist(), cut.tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), pa.array(np.concatenate(starts)),
                     pa.array(np.concatenate(lengths)), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = documents.select("doc_id", "text").mapInArrow(
        run, "doc_id %s, start bigint, length bigint, doc_tokens bigint, ids binary" % kind)
    return pieces.select(
        "doc_id", "start", "length", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"), F.log2("length").cast("int").alias("bucket"), "ids")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each token of every document lies, with a checksum of each piece's ids."""
    return pack(table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
