"""Periodic runs: stretches of words that repeat themselves, such as menus, logs or looping output.

A run is a stretch of words whose smallest period q (words q apart are equal) fits into it at least
twice, and which neither neighbouring word extends. It needs `MIN_WORDS` words at least. All runs of
a text are found, nested and overlapping ones too.

Periods below `DIRECT` come from comparing the words with themselves, shifted by each period. Longer
ones come from minimizers on scales w = DIRECT, 2 DIRECT, 4 DIRECT and so on, for periods from w to
2w - 1. A gram of w/2 words is a minimizer if its hash is the lowest of some w/2 neighbouring grams.
Such a neighbourhood fits into one period, so in a run it comes back one period later, with the
same minimizer: every run has two equal minimizers one period apart. Each such distance is then
extended to both sides as far as the words agree.

Where a gram repeats itself within w/4 words, its minimizers form a regular row. Distances inside a
row are multiples of a short period, whose run other scales find, so only distances between rows
count. They are taken from the rows' ends and steps, and never pair by pair: a text with one word all
over costs no more than another.

The texts of a batch are searched together, longest first, each ended by a word of its own that no
run can hold. Grams are compared by 64-bit hashes of their words' numbers. A null or empty text has
no words and no runs. Repeated rows are searched each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import free_name, words

MIN_WORDS = 12
DIRECT = 16
BATCH_WORDS = 1 << 18
# Multipliers of the splitmix64 generator.
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

FOUND = pa.struct([
    ("n_words", pa.int64()), ("collapsed", pa.string()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))])
FOUND_SQL = "struct<n_words:bigint,collapsed:string,runs:array<struct<start:bigint,length:bigint,period:bigint>>>"


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * MIX[0]
    x = (x ^ x >> np.uint64(27)) * MIX[1]
    return x ^ x >> np.uint64(31)


class Grams:
    """Hashes of all grams of 1, 2, 4, ... words, up to the longest text."""

    def __init__(self, numbers: np.ndarray, longest: int):
        self.levels = [scrambled(numbers.astype(np.uint64) + np.uint64(1))]
        while 2 << len(self.levels) - 1 <= longest:
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(scrambled(last[:-half] * np.uint64(3) + last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many words agree from a and b (a < b) on, or before them if `back`."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            hashes, size = self.levels[level], 1 << level
            x, y = (a - size, b - size) if back else (a, b)
            inside = (x >= 0) & (y < len(hashes))
            same = inside & (hashes[np.where(inside, x, 0)] == hashes[np.where(inside, y, 0)])
            step = np.where(same, -size if back else size, 0)
            a += step
            b += step
        return np.abs(a - start)


def extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """`pick` (minimum or maximum) of each `width` neighbouring values; `width` is a power of two."""
    size = 1
    while size < width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return values


def short_runs(numbers: np.ndarray, min_words: int) -> Iterator[np.ndarray]:
    """Rows (start, end, period) for each period below DIRECT."""
    for period in range(1, min(DIRECT, len(numbers))):
        same = np.concatenate([[False], numbers[period:] == numbers[:-period], [False]])
        start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        end = end + period
        fits = end - start >= max(min_words, 2 * period)
        yield np.stack([start[fits], end[fits], np.full(fits.sum(), period)], axis=1)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the lowest of some `width` neighbours that include it."""
    lowest = extreme(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    best = extreme(np.concatenate([edge, lowest, edge]), width, np.maximum)
    return np.flatnonzero(best == hashes)


def distances(hashes: np.ndarray, w: int) -> tuple:
    """Places of equal minimizers and their distances from w to 2w - 1, each distance once per two rows."""
    places = minimizers(hashes, w // 2)
    places = places[np.argsort(hashes[places], kind="stable")]
    found = hashes[places]
    gap = np.diff(places)
    joined = (found[1:] == found[:-1]) & (gap <= w // 4)
    heads = np.flatnonzero(np.concatenate([[True], ~joined]))
    first, last = places[heads], places[np.append(heads[1:], len(places)) - 1]
    steps = np.gcd.reduceat(np.concatenate([[0], np.where(joined, gap, 0)]), heads)
    value = found[heads]
    seeds, lags = [], []
    for ahead in range(1, 9):  # rows of one hash lie over w/4 apart, so no more than eight are in reach
        a, b = slice(None, -ahead), slice(ahead, None)
        near = np.flatnonzero((value[a] == value[b]) & (first[b] - last[a] < 2 * w))
        if not len(near):
            break
        other = near + ahead
        step = np.gcd(steps[near], steps[other])
        step = np.where(step == 0, 2 * w, step)
        base = first[other] - last[near]
        low = base + np.maximum(-((base - w) // step), 0) * step
        high = np.minimum(last[other] - first[near], 2 * w - 1)
        count = np.maximum((high - low) // step + 1, 0)
        pair = np.repeat(np.arange(len(near)), count)
        lag = low[pair] + (np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)) * step[pair]
        seeds.append(np.maximum(first[near][pair], first[other][pair] - lag))
        lags.append(lag)
    return (np.concatenate(seeds), np.concatenate(lags)) if seeds else (np.zeros(0, int), np.zeros(0, int))


def find_runs(numbers: np.ndarray, lengths: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start, then period.

    `numbers` holds the texts' words as numbers, one text after the other, each followed by a number
    that occurs once. `lengths` counts the words of each text with that one, in descending order.
    """
    runs = list(short_runs(numbers, min_words))
    longest = int(lengths.max(initial=0))
    grams = Grams(numbers, longest)
    w = DIRECT
    while 2 * w < longest:
        level = (w // 2).bit_length() - 1
        reach = int(lengths[lengths > 2 * w].sum())  # shorter texts have no room for these periods
        seeds, lags = distances(grams.levels[level][:reach - w // 2 + 1], w)
        start = seeds - grams.common(seeds, seeds + lags, back=True)
        end = seeds + lags + grams.common(seeds, seeds + lags, back=False)
        fits = end - start >= np.maximum(min_words, 2 * lags)
        runs.append(np.stack([start[fits], end[fits], lags[fits]], axis=1))
        w *= 2
    runs = np.concatenate(runs) if runs else np.zeros((0, 3), int)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also shows multiples of its period: the smallest comes first and stays.
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search(texts: list, min_words: int) -> list:
    """n_words, runs and collapsed text for each text."""
    found = [words((t or "").encode("utf-8", "surrogatepass")) for t in texts]
    order = sorted(range(len(found)), key=lambda i: -len(found[i]))
    known: dict = {}
    numbers = []
    for i in order:
        numbers += [known.setdefault(w, len(known)) for w in found[i]]
        numbers.append(-1)
    numbers = np.array(numbers, np.int64)
    ends = np.flatnonzero(numbers < 0)
    numbers[ends] = len(known) + np.arange(len(ends))
    lengths = np.diff(ends, prepend=-1)
    runs = find_runs(numbers, lengths, min_words)
    dropped = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    dropped = np.cumsum(dropped) > 0
    first = ends - lengths + 1
    cuts = np.searchsorted(runs[:, 0], np.append(first, len(numbers)))
    out: list = [None] * len(texts)
    for place, i in enumerate(order):
        at, own = int(first[place]), runs[cuts[place]:cuts[place + 1]]
        kept = found[i]
        if len(own):
            kept = [w for w, gone in zip(kept, dropped[at:at + len(kept)].tolist()) if not gone]
        out[i] = {"n_words": len(found[i]), "collapsed": b" ".join(kept).decode("utf-8", "surrogatepass"),
                  "runs": [{"start": s - at, "length": e - s, "period": q} for s, e, q in own.tolist()]}
    return out


def with_runs(documents: DataFrame, name: str, min_words: int = MIN_WORDS) -> DataFrame:
    """`documents` with one more column `name`: n_words, runs and collapsed.

    `runs` has start, length and period in words, by start, then period. `collapsed` is the text with
    the first period of each run only, its words joined by single blanks.
    """

    @F.arrow_udf(FOUND_SQL)
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            rows, group, size = [], [], 0
            for text in texts.to_pylist():
                group.append(text)
                size += len(text or "") // 4
                if size >= BATCH_WORDS:
                    rows += search(group, min_words)
                    group, size = [], 0
            yield pa.array(rows + search(group, min_words), FOUND)

    return documents.withColumn(name, run("text"))


def collapse(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`documents` with runs cut down to their first period; texts without runs stay as they are."""
    name = free_name(documents, "found")
    found = with_runs(documents, name, min_words)
    text = F.when(F.size(F.col(name)["runs"]) > 0, F.col(name)["collapsed"]).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*documents.columns)


def run_report(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Number of runs, the longest run, and checksums of all runs and of the collapsed text, for each row."""
    found = with_runs(documents.select("doc_id", "text"), "found", min_words)
    # The longest first; among equals the smallest start, then period.
    best = F.array_min(F.transform("found.runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("found.runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")
    return found.select("doc_id", "found.*", best.alias("best"), listed.alias("listed")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("best.start").alias("start"),
        (-F.col("best.shorter")).alias("length"), F.col("best.period").alias("period"),
        F.expr("-1000 * best.shorter div best.period").alias("exponent_milli"),
        F.sha2(F.col("listed").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")
