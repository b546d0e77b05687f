"""Removal of word sequences that occur more than once in a corpus.

Sequences grow level by level to twice their length, and only those that repeat
at one length are looked at in the next.  Each window is first represented by a
sequence of a quarter of its words, chosen by its content alone, so equal
windows choose equal ones and neighbouring windows mostly share theirs.  Where
that sequence repeats it is extended to double length inside the window, and
where this repeats too, to the windows themselves; runs of neighbouring windows
that are copied as a whole are settled together.  What is shuffled shrinks with
every level, and everything that is counted is combined before the shuffle, so a
passage in a third of all documents does not meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches
from nimbus.llm.words import (
    Words, as_strings, covered, joined_words, mix, slices, sliding_first_min, split_words, text_bytes, whole, widen,
    window_hashes, without_words,
)
from nimbus.llm.storage import stored
from nimbus.operators.joins import broadcast_if_small
from nimbus.sources.tables import read_table


# windows of one run, which are the bits of a long
_RUN = 62


def _short(size: int) -> int:
    """Words of the first level; doubled twice they reach ``size``."""
    return -(-size // 4)


def _chosen(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The short sequences' hashes, each window's first word, and that of the short sequence it chooses."""
    short = _short(size)
    hashes = window_hashes(words, short)
    at = np.flatnonzero(whole(words.offsets, size))
    return hashes, at, sliding_first_min(hashes, size - short + 1)[at] if len(at) else at


def _runs(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that share their sequence of double length.

    Returns each run's first window (as a word index), its number of windows,
    and the hashes of the short sequence, the doubled one and the whole run.
    """
    short = _short(size)
    double = min(size, 2 * short)
    hashes, at, chosen = _chosen(words, size)
    if not len(at):
        return at, at, hashes[:0], hashes[:0], hashes[:0]
    doubled = widen(hashes, short, double)
    windows = widen(doubled, double, size)
    # extended to the right where the window has room there, else to the left
    inside = chosen - at
    left = inside > size - double
    kind = 2 * (inside // _RUN) + left
    new = np.ones(len(at), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (kind[1:] != kind[:-1])
    begin = np.flatnonzero(new)
    n = np.diff(np.append(begin, len(at)))
    first = at[begin]
    sequence = doubled[np.where(left, chosen + short - double, chosen)[begin]] + kind[begin].astype(np.uint64)
    # the first and the last window overlap, so together they hold all words
    run = mix(windows[first] * np.uint64(3) + windows[first + n - 1] + n.astype(np.uint64))
    return first, n, hashes[chosen[begin]], mix(sequence), run


def repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """Where windows of ``size`` words start that also start elsewhere in ``texts`` (doc, text).

    Returns ``doc`` and an array ``found`` of (first, bits) for each document
    with such windows: bit ``k`` stands for the window at word ``first + k``.
    """

    def short_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                hashes, _, chosen = _chosen(split_words(rows.column("text")), size)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[np.unique(chosen)].view(np.int64))], names=["short"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words = split_words(rows.column("text"))
                first, n, short, double, run = _runs(words, size)
                owner = np.searchsorted(words.offsets, first, side="right") - 1
                place = pa.array((first - words.offsets[owner]).astype(np.int32))
                keys = [pa.array(k.view(np.int64)) for k in (short, double, run)]
                columns = [*keys, rows.column("doc").take(pa.array(owner)), place, pa.array(n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["short", "double", "run", "doc", "first", "n"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.filter(batch.column("wanted").is_valid()), "text"):
                words = split_words(rows.column("text"))
                hashes = window_hashes(words, size)
                wanted = rows.column("wanted").flatten()
                owner = np.repeat(np.arange(len(rows)), rows.column("wanted").value_lengths().to_numpy(zero_copy_only=False))
                n = wanted.field("n").to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(n)), n)
                bit = np.arange(len(row)) - (np.cumsum(n) - n)[row]
                at = words.offsets[owner[row]] + wanted.field("first").to_numpy()[row] + bit
                columns = [pa.array(hashes[at].view(np.int64)), wanted.field("run").take(pa.array(row)), pa.array(bit.astype(np.int32)), wanted.field("copies").take(pa.array(row))]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "run", "bit", "copies"])

    short = texts.transform(map_batches, short_sequences, "short bigint").groupBy("short").agg(F.count("*").alias("places"))
    repeated = stored(short.where("places > 1").select("short"), "repeated-sequences")
    # most sequences are unique: where the others are few enough, no run is shuffled
    every = texts.transform(map_batches, runs, "short bigint, double bigint, run bigint, doc bigint, first int, n int")
    extended = stored(every.join(broadcast_if_small(repeated), "short").drop("short"), "extended-sequences")

    double = extended.groupBy("double").agg(F.count("*").alias("places"), F.min("run").alias("low"), F.max("run").alias("high"))
    again = stored(double.where("places > 1").select("double", (F.col("low") != F.col("high")).alias("open")), "repeated-extensions")
    candidates = stored(extended.join(broadcast_if_small(again), "double").drop("double"), "repeated-runs")

    # one place stands for all copies of a run
    unsettled = candidates.where("open").groupBy("run").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "first", "n")).alias("at"))
    wanted = unsettled.groupBy(F.col("at.doc").alias("doc")).agg(F.collect_list(F.struct("run", "at.first", "at.n", "copies")).alias("wanted"))
    # a left join, like that of the caller, so that both read one shuffle of the texts
    single = texts.join(wanted, "doc", "left").transform(map_batches, windows, "window bigint, run bigint, bit int, copies bigint")
    twice = single.groupBy("window").agg(F.sum("copies").alias("places")).where("places > 1").select("window")
    bits = single.join(twice, "window").groupBy("run").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    resolved = candidates.where("open").join(bits, "run").select("doc", "first", "bits")
    settled = candidates.where("not open").select("doc", "first", F.expr("shiftleft(1L, n) - 1").alias("bits"))
    return settled.union(resolved).groupBy("doc").agg(F.collect_list(F.struct("first", "bits")).alias("found"))


def _removed(words: Words, found: pa.Array, size: int) -> np.ndarray:
    """Which words lie in a window that ``found`` lists?"""
    counts = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    spans = found.flatten()
    first = spans.field("first").to_numpy() + np.repeat(words.offsets[:-1], counts)
    bits = spans.field("bits").to_numpy()
    starts = np.concatenate([first[:0], *(first[(bits >> k) & 1 == 1] + k for k in range(_RUN))])
    return covered(len(words.hashes), starts, starts + size)


def _with_found(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """``docs`` with the columns ``__doc``, its key, and ``__found``, its repeated windows."""
    key = F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text))
    texts = docs.select(key.alias("doc"), F.col(text).alias("text"))
    found = repeated_windows(texts, size)
    return docs.withColumn("__doc", key).join(found.select(F.col("doc").alias("__doc"), F.col("found").alias("__found")), "__doc", "left")


def remove_repeats(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words of any window of ``size`` words that occurs elsewhere too.

    Words are separated by blanks, tabs and line breaks and compared as they
    are.  All copies of a repeated window are cut, wherever they stand, the
    same document included; the rest of a text stays as it is.  A document of
    which nothing is left goes.  Null, empty and short texts stay.  Rows with
    the same id are taken to have the same text; a row without an id is known
    by its text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                found, texts = rows.column("__found"), rows.column(text)
                rows = rows.drop_columns(["__doc", "__found"])
                if found.null_count < len(found):
                    words = split_words(texts)
                    removed = _removed(words, found, size)
                    left = np.diff(np.concatenate([[0], np.cumsum(~removed)])[words.offsets])
                    clean = as_strings(*without_words(words, text_bytes(texts)[1], removed))
                    at = rows.schema.get_field_index(text)
                    new = pc.if_else(found.is_valid(), clean.cast(texts.type), texts)
                    rows = rows.set_column(at, rows.schema.field(at), new).filter(pa.array((left > 0) | (np.diff(words.offsets) == 0)))
                yield rows

    marked = _with_found(docs, size, doc_id, text)
    return marked.select(*docs.columns, "__doc", "__found").transform(map_batches, cut, docs.schema)


def repeated_text(spark, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in repeated windows of 35 words, and a digest of the others."""
    size = 35

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words = split_words(rows.column("text"))
                removed = _removed(words, rows.column("__found"), size)
                data, offsets = joined_words(words, ~removed)
                kept, cuts = data.tobytes(), offsets.tolist()
                digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])]
                n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.offsets])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(n_removed), pa.array(digests, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256"],
                )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _with_found(docs, size, "doc_id", "text").transform(map_batches, report, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
