"""Benchmark decontamination: finds and removes test items that occur in training texts.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. The words of all
test items go into one suffix automaton. Each training text streams through it word by word, and the
automaton tells how many of the last words stand somewhere in an item in the same order. A stretch of
at least `window` words is a hit; an item with fewer words is one if it occurs whole.

An automaton holds items of `BLOCK_WORDS` words in all, which bounds what travels to the executors.
A larger benchmark takes several automata, one pass over the texts each.

A null or empty text has no words, and such an item never occurs. An item without id marks words but
has no name in `items`. Items with the same id count as one. Repeated rows are searched each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.licenses import license_words as plain_words
from cohortlens.llm.texts import free_name, lowered, table
from cohortlens.session import work_root

WINDOW = 10
BLOCK_WORDS = 500_000  # about 100 MB in each Python worker
SPAN_WORDS = 10
MAX_COVERAGE = 0.5

PLAIN_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOUND = pa.struct([
    ("n_words", pa.int64()), ("longest", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
FOUND_SQL = ("struct<n_words:bigint,longest:bigint,items:array<string>,"
             "spans:array<struct<start:bigint,end:bigint>>>")


class ItemAutomaton:
    """Suffix automaton over the words of several items.

    A state stands for word sequences that end at the same places. `size` is its longest sequence,
    and `link` leads to the state of the longest suffix that also ends elsewhere. State 0 is empty.
    """

    def __init__(self, items: list, window: int):
        self.window = window
        self.known: dict = {}
        self.link, self.size, follow = [0], [0], [{}]
        texts = [[self.known.setdefault(w, len(self.known)) for w in found] for _, found in items]
        ends = []
        for text in texts:
            state = 0
            for word in text:
                state = self._extend(follow, state, word)
            ends.append(state)
        self.steps = {s << 32 | word: t for s, after in enumerate(follow) for word, t in after.items()}
        # Items shorter than a window, by the state of their whole text.
        self.short: dict = {}
        for (name, _), text, state in zip(items, texts, ends):
            if 0 < len(text) < window:
                self.short.setdefault(state, []).append((len(text), name))
        # For each state, the nearest one along the links with a short item, and that of its last window.
        self.short_at, self.window_at = [0] * len(self.size), [0] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            above = self.link[state]
            self.short_at[state] = state if state in self.short else self.short_at[above]
            if self.size[state] >= window:
                self.window_at[state] = state if self.size[above] < window else self.window_at[above]
        self.owners: dict = {}
        for (name, _), text in zip(items, texts):
            state = 0
            for place, word in enumerate(text, 1):
                state = self.steps[state << 32 | word]
                if place >= window:
                    self.owners.setdefault(self.window_at[state], set()).add(name)

    def _extend(self, follow: list, last: int, word: int) -> int:
        """State of the sequence of `last` with one more word; new or split where needed."""
        if word in follow[last]:
            return self._exact(follow, last, word)
        new = len(self.size)
        self.size.append(self.size[last] + 1)
        self.link.append(0)
        follow.append({})
        while word not in follow[last]:
            follow[last][word] = new
            if last == 0:
                return new
            last = self.link[last]
        self.link[new] = self._exact(follow, last, word)
        return new

    def _exact(self, follow: list, last: int, word: int) -> int:
        """The state after `last` and `word`, split off if it also stands for longer sequences."""
        target = follow[last][word]
        if self.size[target] == self.size[last] + 1:
            return target
        part = len(self.size)
        self.size.append(self.size[last] + 1)
        self.link.append(self.link[target])
        follow.append(dict(follow[target]))
        self.link[target] = part
        while follow[last].get(word) == target:
            follow[last][word] = part
            if last == 0:
                break
            last = self.link[last]
        return part

    def search(self, found: list) -> tuple:
        """Length of the longest hit, names of the items hit, and (start, end) after each hit's last word."""
        steps, link, size, window = self.steps, self.link, self.size, self.window
        spans, names, windows = [], set(), set()
        state = length = longest = 0
        for end, word in enumerate(map(self.known.get, found), 1):
            if word is None:
                state = length = 0
                continue
            after = steps.get(state << 32 | word)
            while after is None:  # every known word follows state 0
                state = link[state]
                length = size[state]
                after = steps.get(state << 32 | word)
            state = after
            length += 1
            reach = 0
            if length >= window:
                reach = length
                windows.add(self.window_at[state])
            shorter = self.short_at[state]
            while shorter:
                for words, name in self.short[shorter]:
                    if words <= length:
                        reach = max(reach, words)
                        names.add(name)
                shorter = self.short_at[link[shorter]]
            if reach:
                spans.append((end - reach, end))
                longest = max(longest, reach)
        return longest, names.union(*map(self.owners.__getitem__, windows)), spans


def merged(spans: list) -> list:
    """The words covered by any of the spans, as ascending spans that neither meet nor overlap."""
    out: list = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def automata(benchmark: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, in blocks that end with the item that reaches `block_words` words."""
    items, total = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        found = plain_words(row["text"])
        items.append((row["item_id"], found))
        total += len(found)
        if total >= block_words:
            yield ItemAutomaton(items, window)
            items, total = [], 0
    yield ItemAutomaton(items, window)


def searcher(automaton: Broadcast):
    """A function of (text, what earlier automata found in it) that adds what this automaton finds."""

    @F.arrow_udf(FOUND_SQL)
    def search(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in parts:
            rows = []
            for text, before in zip(texts.to_pylist(), earlier.to_pylist()):
                found = plain_words(text)
                longest, names, spans = automaton.value.search(found)
                names.discard(None)
                if before:
                    longest = max(longest, before["longest"])
                    names.update(before["items"])
                    spans += [(s["start"], s["end"]) for s in before["spans"]]
                rows.append({"n_words": len(found), "longest": longest, "items": sorted(names),
                             "spans": [{"start": a, "end": b} for a, b in merged(spans)]})
            yield pa.array(rows, FOUND)

    return search


def with_matches(documents: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """`documents` with one more column `name`: n_words, longest, items and spans (words, end excluded)."""
    context = documents.sparkSession.sparkContext
    out = documents.withColumn(name, F.lit(None).cast(FOUND_SQL))
    for block, automaton in enumerate(automata(benchmark, window, block_words)):
        if block:  # so that no two automata are in use at once
            work_root(documents.sparkSession)
            out = out.checkpoint()
        out = out.withColumn(name, searcher(context.broadcast(automaton))("text", name))
    return out


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit (words in any hit), longest, items (ids as text) and spans for each row."""
    hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return with_matches(documents.select("doc_id", "text"), benchmark, "found", window, block_words).select(
        "doc_id", "found.n_words", hit.alias("n_hit"), "found.longest", "found.items", "found.spans")


def without_spans(text: str, spans: list) -> str:
    """`text` without the words of the spans and what stands between them."""
    data = (text or "").encode("utf-8", "surrogatepass")
    places = [m.span() for m in PLAIN_WORD.finditer(lowered(text))]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def decontaminate(documents: DataFrame, benchmark: DataFrame, span_words: int = SPAN_WORDS,
                  max_coverage: float = MAX_COVERAGE, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """`documents` without benchmark text, all other columns unchanged.

    Spans of at least `span_words` words are cut out of the text. A document goes as a whole if more
    than `max_coverage` of its words lie in such spans.
    """
    name = free_name(documents, "found")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_spans(t, s) if s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())],
                        pa.string())

    marked = with_matches(documents, benchmark, name, window, block_words)
    long_spans = F.filter(F.col(name)["spans"], lambda s: s["end"] - s["start"] >= span_words)
    marked = marked.withColumn(name, F.struct(F.col(name)["n_words"].alias("n_words"), long_spans.alias("spans")))
    covered = F.aggregate(F.col(name)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return marked.where(covered <= max_coverage * F.col(name)["n_words"]).withColumn(
        "text", cut("text", F.col(name)["spans"])).select(*documents.columns)


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort("items"), ",").cast("binary")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest")
