"""Find and remove benchmark items in training documents with a suffix automaton.

The automaton of all items' words follows each document word by word and
always knows the longest run of words, ending here, that stands in an item.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 13
MAX_COVERAGE = 0.05
WORDS_PER_AUTOMATON = 2_000_000

# ASCII letters and digits and every non-ASCII byte belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def normalised_words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton of benchmark items over word numbers.

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter item; each state knows the items whose windows end in it.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = []
        for item, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            if ids:
                numbered.append((item, ids))
                self._add(ids)
        self.ends: dict[int, dict[int, set[str]]] = {}
        for item, ids in numbered:
            width = min(window, len(ids))
            for at, state, _ in self._walk(ids, width):
                if at + 1 >= width:
                    named = self.ends.setdefault(state, {}).setdefault(width, set())
                    named.update([item] if item is not None else [])
        self.above = self._nearest_ends()
        self.shortest = min((min(window, len(ids)) for _, ids in numbered), default=0)
        self.known_pairs = self._pair_filter(ids for _, ids in numbered)

    def _add(self, ids: list[int]) -> None:
        last = 0
        for word in ids:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` behind the state ``last`` of the item being read; returns the new last state."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return state

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter strings of ``known``, up to ``at`` plus ``word``, a state of their own."""
        state = self._state(self.length[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = state
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = state
            at = self.link[at]
        return state

    def _walk(self, ids: Iterable[int], longest: int | None = None) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest match that ends at each word, cut to ``longest`` words."""
        state = matched = 0
        for at, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            following = self.next[state].get(word)
            state, matched = (following, matched + 1) if following is not None else (0, 0)
            if longest is not None and matched > longest:
                matched = longest
            while longest is not None and state and self.length[self.link[state]] >= matched:
                state = self.link[state]
            yield at, state, matched

    def _nearest_ends(self) -> array:
        """For each state, itself or the next state up its suffix links in which a window ends, else -1."""
        above = array("q", repeat(-1, len(self.length)))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            above[state] = state if state in self.ends else above[self.link[state]]
        return above

    def _pair_filter(self, items: Iterable[list[int]]) -> np.ndarray:
        """Bit table of the word pairs that stand side by side in items."""
        pairs = [self._pair_slots(np.array(ids)) for ids in items]
        table = np.zeros(1 << 22, bool)
        if pairs:
            table[np.concatenate(pairs)] = True
        return table

    @staticmethod
    def _pair_slots(ids: np.ndarray) -> np.ndarray:
        return ((ids[:-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + ids[1:].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(42)).astype(np.int64)

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of ``words`` that windows cover, in order and apart, and the items they come from.

        A match of n words needs n known words and n - 1 pairs that items
        contain, so only stretches of that kind are followed.
        """
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return spans, items
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        joined = self.known_pairs[self._pair_slots(ids)] & (ids[:-1] > 0) & (ids[1:] > 0)
        starts = np.flatnonzero((ids > 0) & ~np.concatenate([[False], joined]))
        ends = np.flatnonzero((ids > 0) & ~np.concatenate([joined, [False]])) + 1
        long = ends - starts >= self.shortest
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            for at, state, matched in self._walk(ids[start:end].tolist()):
                state, widest = self.above[state], 0
                while state > 0:
                    for width, found in self.ends[state].items():
                        if width <= matched:
                            items |= found
                            widest = max(widest, width)
                    state = self.above[self.link[state]]
                if widest:
                    first, last = start + at + 1 - widest, start + at + 1
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, last))
        return spans, items


def _automata(items: DataFrame, window: int, words_per_automaton: int) -> Iterator[ItemAutomaton]:
    """Automata of bounded size that together hold all items: each reads the items of one hash block."""
    sized = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / 4 / words_per_automaton))
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toLocalIterator()
        yield ItemAutomaton(((r.item_id, normalised_words(r.text)) for r in rows), window)


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, words_per_automaton: int = WORDS_PER_AUTOMATON) -> DataFrame:
    """Add the struct ``benchmark`` to ``docs``: the benchmark text that each document holds.

    Its fields are ``n_words``, ``n_hit`` (words inside any window), ``spans``
    (first word and end of each covered range, one after the other) and
    ``item_ids`` (as sorted strings). A column of that name in the input is
    replaced; all others are kept. Null and empty texts have no words and no
    hits. Items without words match nothing, items without an id hit words
    but are not named, and items that share an id count as one.

    Items of more than ``words_per_automaton`` words in all (counted as four
    bytes) are split over several automata, and documents pass one after the
    other, so what is broadcast at once stays bounded.
    """
    kind = "struct<n_words: bigint, n_hit: bigint, spans: array<bigint>, item_ids: array<string>>"
    found = docs.withColumn("benchmark", F.lit(None).cast(kind))
    for automaton in _automata(items, window, words_per_automaton):
        found = _matched(found, docs.sparkSession.sparkContext.broadcast(automaton))
    return found


def _matched(docs: DataFrame, automaton) -> DataFrame:
    """Add what one automaton finds to the ``benchmark`` column."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton.value
        for batch in batches:
            rows = []
            for text, before in zip(batch["text"], batch["benchmark"].to_pylist()):
                words = normalised_words(text.as_py())
                spans, items = known.matches(words)
                if before:
                    earlier = before["spans"]
                    spans = merged_spans([*zip(earlier[::2], earlier[1::2]), *spans])
                    items |= {*before["item_ids"]}
                rows.append({"n_words": len(words), "n_hit": sum(b - a for a, b in spans), "spans": [x for span in spans for x in span], "item_ids": sorted(items)})
            at = batch.schema.get_field_index("benchmark")
            yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))

    return docs.mapInArrow(match, docs.schema)


def merged_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges that ``spans`` cover together, in order and apart."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def is_contaminated(max_coverage: float = MAX_COVERAGE) -> Column:
    """Whether words are hit and make up at least ``max_coverage`` of the document, from ``benchmark``."""
    return (F.col("benchmark.n_hit") > 0) & (F.col("benchmark.n_hit") >= F.col("benchmark.n_words") * F.lit(str(max_coverage)).cast("decimal(6,4)"))


def text_without_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The text without the given word ranges; a null text stays null."""

    def cut(whole: str | None, ranges) -> str | None:
        if whole is None or ranges is None:
            return whole
        raw = whole.encode("utf-8", "replace")
        words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
        kept, at = [], 0
        for first, end in zip(ranges[::2], ranges[1::2]):
            kept.append(raw[at : words[first][0]])
            at = words[end - 1][1]
        return b"".join([*kept, raw[at:]]).decode("utf-8", "replace")

    return pd.Series([cut(t, s) for t, s in zip(text, spans)], dtype=object)


def remove_benchmark_spans(found: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Add ``clean_text``: the text, without its benchmark spans where they reach the coverage limit."""
    bad = is_contaminated(max_coverage)
    cut = F.pandas_udf(text_without_spans, "string")(F.when(bad, F.col("text")), F.when(bad, F.col("benchmark.spans")))
    return found.withColumn("clean_text", F.when(bad, cut).otherwise(F.col("text")))


def drop_contaminated(docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE, **options) -> DataFrame:
    """The documents in which benchmark text stays below the coverage limit, unchanged."""
    found = find_benchmark_text(docs, items, **options)
    return found.where(~is_contaminated(max_coverage)).select(docs.columns)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and its text without them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return remove_benchmark_spans(found).select(
        "doc_id",
        "benchmark.n_words",
        "benchmark.n_hit",
        F.size("benchmark.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "clean_text",
    )
