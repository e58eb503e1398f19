"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all their words and word beginnings, so that an unseen ending of a known
stem still counts. A term's weight is also multiplied by the evidence (log-likelihood ratio) that the
labels use it differently, which lets telling words decide and not the topic. No term is left out.

The examples lie in an inverted index that is cut into blocks. Terms in few examples have plain posting
lists. Terms in many have their weights side by side per block, and each block's largest one. The terms
that tell least are kept per example, with the length of that part of its vector. A search adds up the
lists, bounds each block with its maxima, and scores blocks until none left can reach the k-th best
cosine. The terms that tell least are added for those examples only that can still be among the k best, so
the cosines are exact. Texts are searched in batches. The neighbours vote with their cosine as weight.

Bound: at most `MAX_EXAMPLES` labelled rows of each label are used for fitting. Every document is scored
over its whole text, and is never its own neighbour, so its own label says nothing about it.

A null or empty text, and one without a term of any example, gets the toxic share among the examples
without terms. Rows with a null label or id teach nothing. Without examples every score is 0. Repeated
rows are scored each. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.texts import lowered, remainder, table, words
from cohortlens.session import work_root

MAX_EXAMPLES = 4000
NEIGHBOURS = 15
THRESHOLD = 0.3
BEGINNINGS = (4, 5, 6)
MOST_TERMS = 1 + len(BEGINNINGS)  # of one word
BLOCK = 64
FREQUENT = 1 / 16  # share of the examples from which on a term counts as frequent
LIGHT = 0.04  # usual length of the part of an example's vector that is kept per example
TEXTS_AT_ONCE = 256
CACHE_WORDS = 500_000
PRIOR_VOTES = 0.5  # weight of the prior, in votes of the neighbours' mean weight

WORD = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list:
    """The word itself (marked by a trailing blank) and its beginnings."""
    return [word + " "] + [word[:n] for n in BEGINNINGS if len(word) >= n]


class TermNumbers(dict):
    """Row of each word in a table of its terms' numbers, worked out when first asked for.

    A term's number is its hash, or its place among `hashes` if those are given; others have none then.
    """

    def __init__(self, hashes: np.ndarray | None = None):
        super().__init__()
        self.places = None if hashes is None else dict(zip(hashes.tolist(), range(len(hashes))))
        self.table, self.sizes = array("Q"), array("B")

    def __missing__(self, word: str) -> int:
        numbers = [xxhash.xxh64_intdigest(t) for t in word_terms(word)]
        if self.places is not None:
            numbers = [self.places[n] for n in numbers if n in self.places]
        self[word] = row = len(self)
        self.table.extend(numbers + [0] * (MOST_TERMS - len(numbers)))
        self.sizes.append(len(numbers))
        return row

    def counts(self, text: str | None) -> tuple:
        """The different terms of a whole text and how often each occurs."""
        if len(self) >= CACHE_WORDS:
            self.clear()
            self.table, self.sizes = array("Q"), array("B")
        found = Counter(WORD.findall((text or "").lower()))
        rows = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        used = np.arange(MOST_TERMS) < np.frombuffer(self.sizes, np.uint8)[rows, None]
        terms = np.frombuffer(self.table, np.uint64 if self.places is None else np.int64).reshape(-1, MOST_TERMS)[rows][used]
        times = np.repeat(np.fromiter(found.values(), np.int64, len(found)), MOST_TERMS)[used.ravel()]
        order = np.argsort(terms)
        terms = terms[order]
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
        return terms[first], np.add.reduceat(times[order], first) if len(first) else times


def family(text: str | None) -> int:
    """Smallest hash of a text's 3-word shingles: mostly the same for near copies."""
    found = words(lowered(text))
    shingles = map(b" ".join, zip(found, found[1:], found[2:]))
    return min(map(xxhash.xxh64_intdigest, shingles), default=xxhash.xxh64_intdigest(b" ".join(found))) >> 1


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Up to `limit` labelled documents of each label, chosen by a hash of their id."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        "doc_id is not null and label in (0, 1)")
    picks = [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for y in (0, 1)]
    sample = picks[0].unionByName(picks[1]).groupBy("doc_id").agg(F.max("label").alias("label"))
    # At most 2 * limit pairs of numbers, so the sample is always small enough to broadcast.
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("family", pa.array([family(t) for t in batch["text"].to_pylist()], pa.int64()))

    # Copies of one text would make all its words look telling, so each family teaches once.
    return (
        rows.select(F.col("doc_id").cast("bigint").alias("doc_id"), "label", "text")
        .mapInArrow(families, "doc_id bigint, label int, text string, family bigint")
        .groupBy("family", "label").agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select("first.doc_id", "label", "first.text")
    )


def evidence(toxic: np.ndarray, clean: np.ndarray, n1: int, n0: int) -> np.ndarray:
    """Log-likelihood ratio of terms found in so many of n1 toxic and n0 clean examples."""
    share = (toxic + clean) / (n1 + n0)

    def part(x, expected):
        return np.where(x > 0, x * np.log(np.maximum(x, 1) / np.maximum(expected, 1e-300)), 0.0)

    return 2 * np.maximum(part(toxic, share * n1) + part(clean, share * n0)
                          + part(n1 - toxic, (1 - share) * n1) + part(n0 - clean, (1 - share) * n0), 0)


@dataclass
class ExampleIndex:
    """Labelled examples as a block-max inverted index over weighted TF-IDF vectors of length 1.

    Terms have numbers in the order of `hashes`. `column` gives a frequent term's column in `dense`
    (one row per example) and `most` (one row per block), and -1 for others, whose postings are
    `rows` and `weights` from `starts[term]` on. It is -2 for light terms: `light` has those of each
    example with their weights, and `lengths` the length of that part of its vector.
    """

    hashes: np.ndarray
    factors: np.ndarray
    column: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    dense: np.ndarray
    most: np.ndarray
    light: list
    lengths: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    prior: float

    @classmethod
    def build(cls, examples: list, vote_weights: dict) -> ExampleIndex:
        """`examples`: (doc_id, label, term hashes, counts). Those without terms only set the prior."""
        bare = [(vote_weights[y], y) for _, y, terms, _ in examples if not len(terms)]
        examples = [e for e in examples if len(e[2])]
        labels = np.array([e[1] for e in examples], int)
        hashes = np.concatenate([e[2] for e in examples] or [np.zeros(0, np.uint64)])
        hashes.sort()
        hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]]
        found, toxic = np.zeros(len(hashes), int), np.zeros(len(hashes), int)
        for _, label, own, _ in examples:
            at = np.searchsorted(hashes, own)
            found[at] += 1
            toxic[at] += label
        n1 = int(labels.sum())
        n0 = len(labels) - n1
        factors = np.log((1 + n1 + n0) / (1 + found)) + 1
        if n1 and n0:  # with one label only, no term tells anything
            factors = factors * evidence(toxic, found - toxic, n1, n0)

        def vector(example: tuple) -> tuple:
            """Numbers and weights of an example's terms; one example at a time, since all together are large."""
            at = np.searchsorted(hashes, example[2])
            weight = (1 + np.log(example[3])) * factors[at]
            return at, weight / max(np.sqrt(weight @ weight), 1e-300)

        # Neighbours in the order share their weightiest term, which keeps block maxima apart.
        first, squares = [], np.zeros(len(hashes))
        for at, weight in map(vector, examples):
            first.append(at[np.flatnonzero(weight == weight.max())[-1]])
            squares[at] += weight ** 2
        order = np.lexsort((np.array([e[0] for e in examples], np.int64), np.array(first, np.int64)))
        column = np.full(len(hashes), -1, np.int32)
        telling = np.argsort(factors, kind="stable")
        column[telling[np.cumsum(squares[telling]) <= LIGHT ** 2 * len(examples)]] = -2
        frequent = np.flatnonzero((column == -1) & (found >= max(FREQUENT * len(examples), 2)))
        column[frequent] = np.arange(len(frequent))
        blocks = -(-len(examples) // BLOCK)
        dense = np.zeros((blocks * BLOCK, len(frequent)), np.float32)
        starts = np.append(0, np.cumsum(np.where(column == -1, found, 0)))
        free = starts[:-1].copy()  # where each posting list goes on
        rows, weights = np.zeros(starts[-1], np.int32), np.zeros(starts[-1], np.float32)
        light, lengths = [], np.zeros(blocks * BLOCK)
        for row, i in enumerate(order):
            at, weight = vector(examples[i])
            place = column[at]
            dense[row, place[place >= 0]] = weight[place >= 0]
            rare = at[place == -1]
            rows[free[rare]], weights[free[rare]] = row, weight[place == -1]
            free[rare] += 1
            light.append((at[place == -2].astype(np.int32), weight[place == -2].astype(np.float32)))
            lengths[row] = np.linalg.norm(weight[place == -2])
        votes = np.array([vote_weights[int(y)] for y in labels])[order] if len(order) else np.zeros(0)
        total = sum(v for v, _ in bare)
        return cls(hashes, factors, column, starts, rows, weights, dense,
                   dense.reshape(blocks, BLOCK, len(frequent)).max(axis=1, initial=0), light, lengths,
                   np.array([examples[i][0] for i in order], int),
                   labels[order].astype(float), votes, sum(v for v, y in bare if y) / total if total else 0.0)

    def search(self, queries: list, own: list, k: int = NEIGHBOURS) -> list:
        """(rows, cosines) of the k nearest examples of each query, without the one whose id is `own`.

        A query is a pair of terms and weights of length 1. Equal cosines go to the earlier row.
        """
        blocks = len(self.most)
        exact = np.zeros((len(queries), blocks * BLOCK))
        often = np.zeros((len(queries), self.dense.shape[1]), np.float32)
        light, lengths = [], np.zeros(len(queries))
        for i, (terms, weights) in enumerate(queries):
            column = self.column[terms]
            often[i, column[column >= 0]] = weights[column >= 0]
            light.append((terms[column == -2], weights[column == -2]))
            lengths[i] = np.linalg.norm(light[i][1])
            terms, weights = terms[column == -1], weights[column == -1]
            sizes = self.starts[terms + 1] - self.starts[terms]
            at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
            exact[i] = np.bincount(self.rows[at], self.weights[at] * np.repeat(weights, sizes), blocks * BLOCK)
        bounds = exact.reshape(len(queries), blocks, BLOCK).max(axis=2) + often @ self.most.T
        bounds += np.outer(lengths, self.lengths.reshape(blocks, BLOCK).max(axis=1))
        exact[:, len(self.ids):] = -2  # below any bound
        for i, x in enumerate(own):
            exact[i, np.flatnonzero(self.ids == x) if x is not None else []] = -2
        # The block with the highest bound comes first. Its k-th best is a limit that other blocks must reach.
        best = bounds.argmax(axis=1)
        limit = np.zeros(len(queries))
        for first in (True, False):
            for b in range(blocks):
                q = np.flatnonzero(best == b if first else (best != b) & (bounds[:, b] >= limit - 1e-5))
                rows = slice(b * BLOCK, (b + 1) * BLOCK)
                if len(q):
                    exact[q, rows] += often[q] @ self.dense[rows].T
                    if first:
                        limit[q] = np.partition(exact[q, rows], -k, axis=1)[:, -k]
                if not first:
                    exact[(best != b) & (bounds[:, b] < limit - 1e-5), rows] = -2
        out, own_light = [], np.zeros(len(self.column), np.float32)
        for scores, length, (terms, weights) in zip(exact, lengths, light):
            least = np.partition(scores, -k)[-k] if len(scores) > k else 0
            rows = np.flatnonzero(scores + length * self.lengths >= max(least - 1e-6, 1e-9))
            own_light[terms] = weights
            scores[rows] += [own_light[at] @ w for at, w in map(self.light.__getitem__, rows)]
            own_light[terms] = 0
            rows = rows[scores[rows] >= 1e-9]
            rows = rows[np.lexsort((rows, -scores[rows]))[:k]]
            out.append((rows, scores[rows]))
        return out

    def score(self, texts: list, own: list, numbers: TermNumbers) -> list:
        """(score, ids of the toxic examples that speak for it) of each text; `own` are the texts' ids."""
        queries = []
        for text in texts:
            terms, times = numbers.counts(text) if len(self.ids) else (np.zeros(0, int), np.zeros(0))
            weights = (1 + np.log(times)) * self.factors[terms]
            length = np.sqrt(weights @ weights)
            queries.append((terms, weights / length) if length > 0 else (terms[:0], weights[:0]))
        out = []
        for rows, cosines in self.search(queries, own) if len(self.ids) else [(np.zeros(0, int), np.zeros(0))] * len(texts):
            if not len(rows):
                out.append((self.prior, []))
                continue
            weights = cosines * self.votes[rows]
            prior = PRIOR_VOTES * float(self.votes[rows].mean())
            value = (float(weights @ self.labels[rows]) + prior * self.prior) / (float(weights.sum()) + prior)
            out.append((min(1.0, value), [int(self.ids[r]) for r in rows if self.labels[r]]))
        return out

    def score_all(self, texts: list, own: list, numbers: TermNumbers) -> list:
        """`score` in batches of texts."""
        return [x for i in range(0, len(texts), TEXTS_AT_ONCE)
                for x in self.score(texts[i:i + TEXTS_AT_ONCE], own[i:i + TEXTS_AT_ONCE], numbers)]


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index of a bounded sample of labelled documents, with all their terms."""
    work_root(documents.sparkSession)
    examples = labelled_sample(documents, labels, label, max_examples)
    known = {r["y"]: r["count"] for r in labels.select(F.col(label).cast("int").alias("y")).where("y in (0, 1)")
             .groupBy("y").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = TermNumbers()
        for batch in batches:
            found = [numbers.counts(x) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array([f[0].view(np.int64) for f in found], pa.list_(pa.int64())),
                 pa.array([f[1].astype(np.int32) for f in found], pa.list_(pa.int32()))],
                names=["doc_id", "label", "terms", "counts"])

    rows = examples.mapInArrow(count, "doc_id bigint, label int, terms array<bigint>, counts array<int>").toArrow()
    taken = Counter(rows["label"].to_pylist())
    votes = {y: (known.get(y, 0) / sum(known.values())) / (taken[y] / rows.num_rows) if taken[y] else 0.0 for y in (0, 1)}
    found = sorted(zip(rows["doc_id"].to_pylist(), rows["label"].to_pylist(), (
        x.values.to_numpy().view(np.uint64) for x in rows["terms"]), (x.values.to_numpy() for x in rows["counts"])),
        key=lambda r: r[:2])
    return ExampleIndex.build(found, votes)


def score(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """doc_id, score and evidence (ids of the toxic neighbours) per row of `documents`."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = TermNumbers(shared.value.hashes)
        for batch in batches:
            found = shared.value.score_all(batch["text"].to_pylist(), batch["doc_id"].to_pylist(), numbers)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id %s, score double, evidence array<bigint>" % kind)


def without_toxic(documents: DataFrame, index: ExampleIndex, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `documents` that score below `threshold`, all columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("boolean")
    def clean(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        numbers = TermNumbers(shared.value.hashes)
        for texts, own in parts:
            found = shared.value.score_all(texts.to_pylist(), own.to_pylist(), numbers)
            yield pa.array([s < threshold for s, _ in found], pa.bool_())

    return documents.where(clean("text", "doc_id"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the quarter of ids held out for testing."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    index = fit(documents, labels.where(remainder("doc_id", 4) != 2))
    return score(documents, index).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
