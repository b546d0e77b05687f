"""Log-probabilities of texts under an n-gram model of the corpus itself.

The model is never gathered in one place.  Texts are dealt to blocks; every
block lists its distinct word sequences, the counts of all blocks are added up
by ranges of sequence hashes, and each block gets back the totals of its own
sequences, in the order in which it sent them.  From these it builds the part
of the backoff automaton that its texts can reach, and runs through them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.storage import stored
from nimbus.llm.words import split_words, whole, widen
from nimbus.sources.tables import read_table

# Text of one block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
_END = np.uint64(0x5BD1E9955BD1E995)


class Tokens(NamedTuple):
    """Word hashes of a run of texts with an end after each text; text ``k`` owns ``offsets[k]:offsets[k + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    words = split_words(texts, lower=True)
    counts = np.diff(words.offsets)
    offsets = np.concatenate([[0], np.cumsum(counts + 1)])
    hashes = np.full(offsets[-1], _END, dtype=np.uint64)
    hashes[np.arange(len(words.hashes)) + np.repeat(np.arange(len(counts)), counts)] = words.hashes
    return Tokens(hashes, offsets)


def sequences(tokens: Tokens, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the last places of all sequences, the sorted distinct hashes, and which of them is where."""
    hashes = tokens.hashes
    for length in range(1, order + 1):
        if length > 1:
            hashes = widen(hashes, length - 1, length)
        starts = np.flatnonzero(whole(tokens.offsets, length))
        yield starts + length - 1, *np.unique(hashes[starts], return_inverse=True)


class BackoffAutomaton:
    """Smoothed word sequences of a block as states with failure arcs.

    A state is a sequence that the training text continues (0: the empty one).
    Its arcs are the words that follow it there, with their log-probability.
    For any other word the failure arc leads to the sequence without its first
    word, at the price of a weight that keeps the sum of probabilities at 1.
    """

    def __init__(self, tokens: Tokens, totals: list[np.ndarray], n_tokens: int, n_words: int, strength: float, exponent: float):
        self.tokens, order = tokens, len(totals)
        sizes = [1, *(len(t) for t in totals[:-1])]
        self.failure, self.backoff = np.zeros(sum(sizes), dtype=np.int64), np.zeros(sum(sizes))
        keys, weights, targets, base = [], [], [], 0
        for length, ((at, distinct, which), total) in enumerate(zip(sequences(tokens, order), totals), 1):
            # any place of a sequence stands for all of them
            place = np.zeros(len(distinct), dtype=np.int64)
            place[which] = at
            if length == 1:
                self.words, self.counts, self.n_words = which, total[which], len(distinct)
                chance = (total + 1) / (n_tokens + n_words + 1)
                context = shorter = np.zeros(len(distinct), dtype=np.int64)
            else:
                before, last = ids[place - 1], ids[place]
                seen = counts[before]
                # what a sequence leaves to shorter ones grows with its own count
                left = strength * np.maximum(seen, 1) ** exponent
                chance = np.where(seen > 0, (total + left * chance[last]) / (seen + left), chance[last])
                context, shorter = base + before, base + last
                self.backoff[context] = np.log10(left / (seen + left))
                base += len(counts)
            base = max(base, 1)
            own = shorter
            if length < order:
                own = base + np.arange(len(distinct))
                self.failure[own] = shorter
            use = (total > 0) | (length == 1)
            keys.append((context * self.n_words + self.words[place])[use])
            weights.append(np.log10(chance)[use])
            targets.append(np.where(total > 0, own, 0)[use])
            ids, counts = np.zeros(len(tokens.hashes), dtype=np.int64), total
            ids[at] = which
        self.arcs = dict(zip(np.concatenate(keys).tolist(), range(sum(map(len, keys)))))
        self.weights, self.targets = np.concatenate(weights).tolist(), np.concatenate(targets).tolist()
        self.failure, self.backoff = self.failure.tolist(), self.backoff.tolist()

    def scores(self) -> Iterator[float]:
        """The log10 probability of each text, read once from left to right."""
        arcs, weights, targets, failure, backoff, n = self.arcs, self.weights, self.targets, self.failure, self.backoff, self.n_words
        cuts = self.tokens.offsets.tolist()
        for a, b in zip(cuts, cuts[1:]):
            state, total = 0, 0.0
            for word in self.words[a:b].tolist():
                while (arc := arcs.get(state * n + word)) is None:
                    total += backoff[state]
                    state = failure[state]
                total += weights[arc]
                state = targets[arc]
            yield total


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, after that number."""
    width = next(w for w in (1, 2, 4, 8) if counts.max(initial=0) < 1 << (8 * w))
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def _unpacked(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.frombuffer(p, dtype=f"<u{p[0]}", offset=1).astype(np.int64) for p in parts])


def score_texts(
    docs: DataFrame, learned: Column, order: int = 2, strength: float = 2.0, exponent: float = 0.9, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The log10 probability of each text under a model of those rows of ``docs`` for which ``learned`` holds.

    Words are separated by blanks, tabs and line breaks, with A-Z folded; an
    end follows the last word.  A word's chance after a sequence seen ``c``
    times is its share there, mixed with its chance after the shorter sequence
    at a weight of ``strength * c ** exponent``; without any context each
    count is raised by one and all unknown words together have a count of one.
    ``order`` is the length of the longest sequences counted.

    Returns per row of ``docs``: ``doc_id``, ``n_tokens`` (words and end),
    ``n_known`` (those in the training text), ``train_tokens``, ``base_score``
    (the same without contexts) and ``score``.  A null text is empty; null in
    ``learned`` is false; repeated rows stay and are learned each time.  Rows
    with the same id and text are scored in one task.
    """
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    blocks = 1 + int(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    ranges = blocks.bit_length()
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc", "text"), F.lit(blocks)).cast("int"))

    def count(group: pa.Table) -> pa.Table:
        tokens = tokens_of(group.column("text").combine_chunks())
        teaches = np.repeat(group.column("learned").to_numpy(), np.diff(tokens.offsets))
        out = []
        for length, (at, distinct, which) in enumerate(sequences(tokens, order), 1):
            counts = np.bincount(which, weights=teaches[at], minlength=len(distinct)).astype(np.int64)
            part = (distinct >> np.uint64(64 - ranges)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            out += [(length, int(part[a]), distinct[a:b].tobytes(), _packed(counts[a:b])) for a, b in zip(cuts, cuts[1:]) if a < b]
        lengths, parts, keys, counts = zip(*out)
        block = pa.array([group.column("block")[0].as_py()] * len(out), pa.int32())
        return pa.table({"length": pa.array(lengths, pa.int32()), "part": pa.array(parts, pa.int64()), "block": block, "keys": pa.array(keys), "counts": pa.array(counts)})

    def add(group: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, dtype=np.uint64) for k in group.column("keys").to_pylist()]
        counts = _unpacked(group.column("counts").to_pylist())
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, weights=counts, minlength=len(distinct)).astype(np.int64)
        cuts = np.cumsum([0, *map(len, keys)]).tolist()
        known = np.zeros(len(keys), dtype=np.int64)
        known[0] = np.count_nonzero(total)
        return pa.table({
            "length": group.column("length"), "part": group.column("part"), "block": group.column("block"),
            "totals": pa.array([_packed(total[which[a:b]]) for a, b in zip(cuts, cuts[1:])]),
            "tokens": pa.array([int(counts[a:b].sum()) for a, b in zip(cuts, cuts[1:])]), "known": pa.array(known),
        })

    sent = dealt.groupBy("block").applyInArrow(count, "length int, part bigint, block int, keys binary, counts binary")
    totals = stored(sent.groupBy("length", "part").applyInArrow(add, "length int, part bigint, block int, totals binary, tokens bigint, known bigint"), "sequence-counts")
    sums = totals.where("length = 1").agg(F.sum("tokens").alias("tokens"), F.sum("known").alias("known")).first()
    n_tokens, n_words = sums["tokens"] or 0, sums["known"] or 0

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        if not len(texts):
            return texts.select(["doc"]).slice(0, 0).append_column("n_tokens", pa.array([], pa.int64())).append_column("n_known", pa.array([], pa.int64())).append_column("base_score", pa.array([], pa.float64())).append_column("score", pa.array([], pa.float64()))
        tokens = tokens_of(texts.column("text").combine_chunks())
        parts = totals.sort_by([("length", "ascending"), ("part", "ascending")])
        lengths = parts.column("length").to_numpy()
        of_length = [_unpacked(parts.filter(pa.array(lengths == k)).column("totals").to_pylist()) if (lengths == k).any() else np.zeros(0, dtype=np.int64) for k in range(1, order + 1)]
        automaton = BackoffAutomaton(tokens, of_length, n_tokens, n_words, strength, exponent)
        starts, n = tokens.offsets[:-1], np.diff(tokens.offsets)
        return pa.table({
            "doc": texts.column("doc"),
            "n_tokens": pa.array(n),
            "n_known": pa.array(np.add.reduceat((automaton.counts > 0).astype(np.int64), starts)),
            "base_score": pa.array(np.add.reduceat(np.log10(automaton.counts + 1), starts) - n * np.log10(n_tokens + n_words + 1)),
            "score": pa.array(list(automaton.scores())),
        })

    kind = rows.schema["doc"].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, f"doc {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("doc").alias(doc_id), "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark, data_dir: str) -> DataFrame:
    """All ``documents`` scored by a model of six sevenths of them; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
