"""Quality rules: how far a document's letters and words lie from the languages of the corpus.

Each document gives two histograms: its characters by class (small letters, capitals, digits,
blanks, sentence marks, other signs) and its common words (each word that makes up at least
`COMMON_SHARE` of some language, and all others together). They are compared with the same
histograms of whole languages by Jensen-Shannon distance, and the nearest language counts, so a
wrong or missing language tag does no harm. Short texts scatter widely even when they are good, so
the distance allowed shrinks with the number of words, and below `MIN_WORDS_*` a rule stays silent.

The language references come from all documents of the corpus. A language needs `LANGUAGE_WORDS`
words for one, or `LANGUAGE_SHARE` of a small corpus; a null tag gives none. Documents tagged with a
language without reference have nothing to be compared with, so only the fixed rules decide on them.
A null text has no words and fails those. Repeated rows are judged each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.texts import table, words
from cohortlens.session import work_root

COMMON_SHARE = 0.001
LANGUAGE_SHARE = 0.01
LANGUAGE_WORDS = 10_000  # enough for a word of COMMON_SHARE to occur about ten times
MIN_WORDS_LETTERS = 20
MIN_WORDS_COMMON = 50
# Distance allowed for n words: first + second / sqrt(n).
LETTERS_LIMIT = (0.14, 0.9)
COMMON_LIMIT = (0.36, 1.3)
FLUSH_ROWS = 200_000  # distinct words held while counting before they are handed on

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CLASSES = 6


def _class_table() -> bytes:
    """Class of each UTF-8 byte; bytes inside a character get a class of their own."""
    kinds = bytearray([5] * 128 + [CLASSES] * 64 + [0] * 64)
    for chars, kind in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1),
                        (b"0123456789", 2), (BLANKS, 3), (b".,;:?'\"()-", 4)):
        for c in chars:
            kinds[c] = kind
    return bytes(kinds)


CLASS_OF = _class_table()


def letter_histogram(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data.translate(CLASS_OF), np.uint8), minlength=CLASSES + 1)[:CLASSES]


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) between the histogram `p` and each row of `q`."""
    p, q = p / max(p.sum(), 1), q / np.maximum(q.sum(axis=-1, keepdims=True), 1)
    m = (p + q) / 2

    def divergence(a):
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(m > 0, m, 1)), 0).sum(axis=-1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def repeated_words(found: list, window: int = 5) -> int:
    """Words covered by windows of `window` words that occur twice or more, first ones included."""
    windows = list(zip(*(found[i:] for i in range(window))))
    seen = set(windows)
    if len(seen) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def fixed_measures(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    found = words(data)
    lines = [x for x in data.split(b"\n") if x.strip(BLANKS)]
    blanks = len(data) - len(data.translate(None, BLANKS))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(found), len(text or "") - blanks, symbols, len(lines) - len(set(lines)), repeated_words(found)


@dataclass
class References:
    """Histograms of whole languages: by character class, and by common word (last: all others).

    Few languages share a common word, so only counts above 0 are stored: those of word i are
    `counts[starts[i]:starts[i + 1]]`, for the languages `rows` at the same places.
    """

    langs: list
    letters: np.ndarray
    common: dict
    starts: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def histograms(self, items: np.ndarray) -> np.ndarray:
        """Each language's counts of the given common words, and of all its other words together."""
        sizes = self.starts[items + 1] - self.starts[items]
        column = np.repeat(np.arange(len(items)), sizes)
        at = np.arange(len(column)) + np.repeat(self.starts[items] - np.cumsum(sizes) + sizes, sizes)
        out = np.zeros((len(self.langs), len(items) + 1))
        out[self.rows[at], column] = self.counts[at]
        out[:, -1] = self.totals - out.sum(axis=1)
        return out

    def distances(self, text: str | None) -> tuple:
        """Distance of a text's letters and of its common words to the nearest language."""
        data = (text or "").encode("utf-8", "surrogatepass")
        place, others = self.common, len(self.common)
        found = np.fromiter((place.get(w, others) for w in words(data.lower())), np.int64)
        # Words that the text lacks add the same to the distance one by one as together.
        items, own = np.unique(found, return_counts=True)
        return (float(jensen_shannon(letter_histogram(data), self.letters).min()),
                float(jensen_shannon(np.append(own, 0), self.histograms(items)).min()))

    def accepts(self, text: str | None, lang: str | None, n_words: int) -> tuple:
        """Verdict and the two distances."""
        if not len(self.letters):
            return True, 0.0, 0.0
        letters, common = self.distances(text)
        root = max(n_words, 1) ** 0.5
        odd = (n_words >= MIN_WORDS_LETTERS and letters > LETTERS_LIMIT[0] + LETTERS_LIMIT[1] / root
               or n_words >= MIN_WORDS_COMMON and common > COMMON_LIMIT[0] + COMMON_LIMIT[1] / root)
        return not odd or lang is not None and lang not in self.langs, letters, common


def fit_references(documents: DataFrame) -> References:
    """Histograms of every language with enough words, over all rows."""

    def rows(counts: Counter) -> pa.RecordBatch:
        keys = list(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.binary()),
             pa.array([counts[k] for k in keys], pa.int64())], names=["lang", "item", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters: dict = {}
        seen: dict = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                data = text.encode("utf-8", "surrogatepass")
                letters[lang] = letters.get(lang, 0) + letter_histogram(data)
                seen.setdefault(lang, Counter()).update(words(data.lower()))
                if sum(map(len, seen.values())) > FLUSH_ROWS:
                    yield rows(Counter({(g, w): n for g, c in seen.items() for w, n in c.items()}))
                    seen = {}
        yield rows(Counter({(g, w): n for g, c in seen.items() for w, n in c.items()}))
        # Character classes travel as items of one blank and the class number, which no word can be.
        yield rows(Counter({(g, b" %d" % i): int(n) for g, h in letters.items() for i, n in enumerate(h)}))

    items = (
        documents.where("lang is not null and text is not null").select("lang", "text")
        .mapInArrow(count, "lang string, item binary, n bigint").groupBy("lang", "item").agg(F.sum("n").alias("n"))
    )
    work_root(documents.sparkSession)
    items = items.checkpoint()
    is_class = F.substring("item", 1, 1) == F.lit(b" ")
    sizes = items.where(~is_class).groupBy("lang").agg(F.sum("n").alias("n"))
    everything = sizes.agg(F.sum("n")).first()[0] or 0
    # At most 1 / COMMON_SHARE words of each language come back.
    enough = min(LANGUAGE_WORDS, LANGUAGE_SHARE * everything)
    totals = {r["lang"]: r["n"] for r in sizes.where(F.col("n") >= enough).collect()}
    if not totals:
        return References([], np.zeros((0, CLASSES)), {}, *[np.zeros(0)] * 4)
    least = sizes.where(F.col("n") >= enough).select("lang", (F.col("n") * COMMON_SHARE).alias("least"))
    kept = items.join(F.broadcast(least), "lang").where(is_class | (F.col("n") >= F.col("least"))).collect()
    langs = sorted(totals)
    place = {g: i for i, g in enumerate(langs)}
    letters = np.zeros((len(langs), CLASSES))
    common = {w: i for i, w in enumerate(sorted({bytes(r["item"]) for r in kept if bytes(r["item"])[:1] != b" "}))}
    others = np.array([totals[g] for g in langs])
    found = []
    for r in kept:
        item, row = bytes(r["item"]), place[r["lang"]]
        if item[:1] == b" ":
            letters[row, int(item)] = r["n"]
        else:
            found.append((common[item], row, r["n"]))
            others[row] -= r["n"]
    found += [(len(common), row, n) for row, n in enumerate(others.tolist())]
    column, rows_of, counts = np.array(sorted(found)).T
    starts = np.searchsorted(column, np.arange(len(common) + 2))
    return References(langs, letters, common, starts, rows_of, counts, np.array([totals[g] for g in langs]))


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    return n_words < 10 or 100 * n_repeat_words > 20 * n_words


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(documents: DataFrame, references: References) -> DataFrame:
    """doc_id, the fixed measures, both distances and the verdict for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            fixed = [fixed_measures(t) for t in texts]
            failed = [base_failed(m[0], m[4]) for m in fixed]
            seen = [references.accepts(t, g, m[0]) for t, g, m in zip(texts, batch["lang"].to_pylist(), fixed)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([m[i] for m in fixed], pa.int64()) for i in range(5)),
                 pa.array(failed, pa.bool_()), pa.array([s[0] and not f for s, f in zip(seen, failed)], pa.bool_()),
                 pa.array([s[1] for s in seen], pa.float64()), pa.array([s[2] for s in seen], pa.float64())],
                names=["doc_id", *MEASURES, "base_failed", "kept", "letter_distance", "word_distance"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "lang").mapInArrow(
        run, "doc_id %s, %s, base_failed boolean, kept boolean, letter_distance double, word_distance double"
        % (kind, ", ".join("%s bigint" % m for m in MEASURES)))


def well_formed(documents: DataFrame, references: References) -> DataFrame:
    """The rows of `documents` that pass all rules, all columns unchanged."""

    @F.arrow_udf("boolean")
    def passes(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs in parts:
            out = []
            for text, lang in zip(texts.to_pylist(), langs.to_pylist()):
                m = fixed_measures(text)
                out.append(not base_failed(m[0], m[4]) and references.accepts(text, lang, m[0])[0])
            yield pa.array(out, pa.bool_())

    return documents.where(passes("text", "lang"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    documents = table(spark, folder, "documents")
    return judge(documents, fit_references(documents))
