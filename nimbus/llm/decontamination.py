"""Removal of benchmark test items from training texts.

All test items go into one generalised suffix automaton over their words.
Training texts stream through it: after each word the automaton tells the
longest run of words, ending there, that occurs in any item.  No training
text is shuffled.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.llm.batches import map_batches
from nimbus.llm.words import NOT_ALPHANUMERIC, Words, as_strings, covered, slices, split_words, text_bytes, whole, widen, without_words
from nimbus.runtime import fresh_name
from nimbus.sources.tables import read_table

# Bytes of item text in one automaton, which takes some 25 times as much memory; more items make further passes.
ITEM_BYTES = 8 << 20

OVERLAP = "struct<n_words:bigint,longest:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"


class ItemAutomaton:
    """Suffix automaton of item word sequences that knows whose windows end in each state.

    A window is ``size`` consecutive words of an item, or a shorter item as a
    whole.
    """

    def __init__(self, items: list[tuple[str | None, list[int]]], size: int):
        self.size = size
        # nearly all states have one step on; the further ones of the others are in `more`
        self.word, self.step, self.more = array("Q"), array("i"), {}
        self.link, self.length = array("i"), array("i")
        self._state(0, -1, None, -1, 0)
        for _, words in items:
            last = 0
            for word in words:
                last = self._append(last, word)
        self.names = [name for name, _ in items]
        # nearly all windows are of one item; states with several have them in `shared`
        self.owner, self.shared = array("i", [-1]) * len(self.link), {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for item, (name, words) in enumerate(items):
            for _, state, length in self.matches(words):
                if length >= size:
                    held = self._holding(state, size)
                    if self.owner[held] < 0:
                        self.owner[held] = item
                    elif self.owner[held] != item:
                        self.shared.setdefault(held, {self.owner[held]}).add(item)
            if 0 < len(words) < size:
                self.short.setdefault(self._holding(state, len(words)), {}).setdefault(len(words), set()).add(name)
        self.shortest = min([size, *(len(words) for _, words in items if words)])

    def _next(self, state: int, word: int) -> int:
        """The state after one more word, or -1."""
        if self.step[state] >= 0 and self.word[state] == word:
            return self.step[state]
        more = self.more.get(state)
        return -1 if more is None else more.get(word, -1)

    def _set(self, state: int, word: int, to: int) -> None:
        if self.step[state] < 0 or self.word[state] == word:
            self.word[state], self.step[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _append(self, last: int, word: int) -> int:
        known = self._next(last, word)
        if known >= 0:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(0, -1, None, 0, self.length[last] + 1)
        while last >= 0 and self._next(last, word) < 0:
            self._set(last, word, new)
            last = self.link[last]
        if last >= 0:
            known = self._next(last, word)
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, word, known)
        return new

    def _state(self, word: int, step: int, more: dict[int, int] | None, link: int, length: int) -> int:
        self.word.append(word)
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        if more is not None:
            self.more[len(self.link) - 1] = dict(more)
        return len(self.link) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter sequences of state ``known`` a state of their own."""
        half = self._state(self.word[known], self.step[known], self.more.get(known), self.link[known], self.length[last] + 1)
        self.link[known] = half
        while last >= 0 and self._next(last, word) == known:
            self._set(last, word, half)
            last = self.link[last]
        return half

    def _items(self, state: int) -> set[str | None]:
        """The items with a window that ends in ``state``."""
        return {self.names[item] for item in self.shared.get(state, (self.owner[state],))}

    def _holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what ``state`` matches."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: its position, the state and the longest matching length."""
        state = length = 0
        for at, word in enumerate(words):
            while (to := self._next(state, word)) < 0 and state:
                state = self.link[state]
                length = self.length[state]
            if to >= 0:
                state, length = to, length + 1
            yield at, state, length

    def find(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str], int]:
        """Ranges of words inside item windows, the items they are from, and the longest match."""
        ranges, items, longest = [], set(), 0
        for at, state, length in self.matches(words):
            if length >= self.size:
                ranges.append((at + 1 - self.size, at + 1))
                items |= self._items(self._holding(state, self.size))
                longest = max(longest, length)
            while self.short and state:
                for size, names in self.short.get(state, {}).items():
                    if size <= length:
                        ranges.append((at + 1 - size, at + 1))
                        items |= names
                        longest = max(longest, size)
                state = self.link[state]
        return ranges, items, longest


def mark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", out: str = "overlap", item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``docs`` with a column ``out``: which words lie in windows of test items.

    ``items`` has ``item_id`` and ``text``.  Words are runs of ASCII letters
    and digits and of characters beyond ASCII, with A-Z folded.  ``out`` holds
    ``n_words``, the ``longest`` match, the ``spans`` of covered words (first,
    and the one after the last) and the ids of the ``items``, sorted as
    strings.  Null and empty texts have no words; items without words match
    nothing; an item without an id marks its words but isn't listed; items
    with the same id count once.  Repeated rows stay, each with its own mark.
    Items of more than ``item_bytes`` in all are matched in several passes.
    """
    items = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(total) // item_bytes
    part_of = F.pmod(F.xxhash64("text"), F.lit(parts))
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.StructType.fromDDL(f"x {OVERLAP}")["x"].dataType)])
    marked = docs.withColumn(out, F.lit(None).cast(OVERLAP))
    for part in range(parts):
        own = items.where(part_of == part).collect()
        words = split_words(pa.array([r["text"] for r in own], pa.string()), NOT_ALPHANUMERIC, lower=True)
        marked = marked.transform(map_batches, _marker(words, [r["item_id"] for r in own], window, text, out), schema)
    return marked


_built: dict[str, ItemAutomaton] = {}


def _automaton(key: str, items: Words, names: list[str | None], window: int) -> ItemAutomaton:
    """Built once per Python worker and set of items, not for each task."""
    if key not in _built:
        _built.clear()
        _built[key] = ItemAutomaton([(name, items.hashes[a:b].tolist()) for name, a, b in zip(names, items.offsets, items.offsets[1:])], window)
    return _built[key]


def _marker(items: Words, names: list[str | None], window: int, text: str, out: str) -> Callable:
    key = fresh_name("items")
    known = np.unique(items.hashes)
    pairs = np.unique(widen(items.hashes, 1, 2)[whole(items.offsets, 2)])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(key, items, names, window)
        for batch in batches:
            for rows in slices(batch, text):
                words = split_words(rows.column(text), NOT_ALPHANUMERIC, lower=True)
                found = _find(automaton, words, known, pairs)
                at = rows.schema.get_field_index(out)
                before = rows.column(at).to_pylist() if rows.column(at).null_count < len(rows) else [None] * len(rows)
                marks = [_merge(found.get(k), before[k], int(n)) for k, n in enumerate(np.diff(words.offsets))]
                yield rows.set_column(at, rows.schema.field(at), pa.array(marks, rows.schema.field(at).type))

    return mark


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _find(automaton: ItemAutomaton, words: Words, known: np.ndarray, pairs: np.ndarray) -> dict[int, list]:
    """Matches by text.  Only stretches whose neighbouring words are all neighbours in items can hold a window."""
    if automaton.shortest > 1:
        linked = _is_in(widen(words.hashes, 1, 2), pairs) & whole(words.offsets, 2)
        reach = 1
    else:
        linked, reach = _is_in(words.hashes, known), 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], linked.astype(np.int8), [0]])))
    first, last = edges[::2], edges[1::2] + reach
    long = last - first >= automaton.shortest
    found: dict[int, list] = {}
    texts = np.searchsorted(words.offsets, first[long], side="right") - 1
    for k, a, b in zip(texts.tolist(), first[long].tolist(), last[long].tolist(), strict=True):
        while a < b:
            # words of neighbouring texts may touch where single words are items
            end = min(b, int(words.offsets[k + 1]))
            ranges, items, longest = automaton.find(words.hashes[a:end].tolist())
            if ranges:
                shift = a - int(words.offsets[k])
                found.setdefault(k, []).append(([(x + shift, y + shift) for x, y in ranges], items, longest))
            a = end
            while a < b and words.offsets[k + 1] <= a:
                k += 1
    return found


def _merge(found: list | None, before: dict | None, n_words: int) -> dict:
    if not found:
        return before or {"n_words": n_words, "longest": 0, "spans": [], "items": []}
    ranges = np.array([r for x, _, _ in found for r in x] + [(s["first"], s["last"]) for s in (before or {}).get("spans", [])])
    inside = covered(n_words, ranges[:, 0], ranges[:, 1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]]))).tolist()
    items = reduce(set.union, (x for _, x, _ in found), set((before or {}).get("items", [])))
    return {
        "n_words": n_words,
        "longest": max([(before or {}).get("longest", 0), *(x for _, _, x in found)]),
        "spans": [{"first": a, "last": b} for a, b in zip(edges[::2], edges[1::2], strict=True)],
        "items": sorted(items - {None}),
    }


def span_words(spans: str) -> F.Column:
    """Number of words in an array of spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def remove_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, max_span: int = 9, max_coverage: float = 0.5, text: str = "text", least_item: int = 5) -> DataFrame:
    """``docs`` without text from test items.

    Covered spans of more than ``max_span`` words are cut out of the text, and
    so are whole items that are shorter than a window but have ``least_item``
    words; a document goes as a whole where spans cover more than
    ``max_coverage`` of its words.  All other documents stay as they are, in
    all columns.
    """
    marked = mark_overlap(docs, items, window, text, "__overlap")
    n_words = F.size(F.array_remove(F.split("text", r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"), ""))
    short = items.where(n_words.between(least_item, window - 1))
    if short.isEmpty():
        marked = marked.withColumn("__short", F.lit(None).cast(OVERLAP))
    else:
        marked = mark_overlap(marked, short, window, text, "__short")
    kept = marked.where(span_words("__overlap.spans") <= max_coverage * F.col("__overlap.n_words"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                marks = zip(rows.column("__overlap").to_pylist(), rows.column("__short").to_pylist(), strict=True)
                spans = [[s for s in m["spans"] if s["last"] - s["first"] > max_span] + (x["spans"] if x else []) for m, x in marks]
                rows = rows.drop_columns(["__overlap", "__short"])
                hit = [k for k, s in enumerate(spans) if s]
                if hit:
                    texts = rows.column(text)
                    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
                    ranges = np.array([(s["first"] + words.offsets[k], s["last"] + words.offsets[k]) for k in hit for s in spans[k]])
                    removed = covered(len(words.hashes), ranges[:, 0], ranges[:, 1])
                    clean = as_strings(*without_words(words, text_bytes(texts)[1], removed))
                    at = rows.schema.get_field_index(text)
                    rows = rows.set_column(at, rows.schema.field(at), pc.if_else(texts.is_valid(), clean, None).cast(rows.schema.field(at).type))
                yield rows

    return kept.transform(map_batches, cut, docs.schema)


def benchmark_overlap(spark, data_dir: str) -> DataFrame:
    """Per document: how many of its words come from benchmark items, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_overlap(docs, read_table(spark, data_dir, "benchmark"), window=10)
    n_hit = span_words("overlap.spans")
    return marked.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.col("overlap.longest").alias("longest_match"),
    )
