"""Language identification by known words first, then by ever shorter character sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.llm.batches import map_batches
from nimbus.llm.words import Words, hash_ranges, mix, slices, split_words, whole, window_hashes
from nimbus.sources.tables import read_table

NOT_LETTERS = frozenset(b for b in range(128) if not chr(b).isalpha())
LONGEST = 5
UNKNOWN = "und"
# A letter is common where at least one in 10,000 letters is the same.
COMMON = np.log(1e-4)


class LanguageModel(NamedTuple):
    """Log frequencies per language of words and character sequences, by hash."""

    languages: list[str]
    keys: np.ndarray
    weights: np.ndarray  # (keys, languages)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands, and whether it is known."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


def _letters(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), NOT_LETTERS)


def _key(hashes: np.ndarray, length: int) -> np.ndarray:
    """Keys that keep words (length 0) and sequences of each length apart."""
    return mix(hashes + np.uint64(length + 1) * np.uint64(0xA24BAED4963EE407))


def _sequences(words: Words, chosen: np.ndarray, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For lengths from ``longest`` to 1: keys of the character sequences of the chosen words, and each one's word."""
    sizes = words.ends[chosen] - words.starts[chosen]
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.repeat(words.starts[chosen] - cuts[:-1], sizes) + np.arange(cuts[-1])]
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    chars = hash_ranges(data, begins, np.append(begins[1:], len(data)))
    offsets = np.searchsorted(begins, cuts)
    owner = np.repeat(np.arange(len(chosen)), np.diff(offsets))
    for n in range(longest, 0, -1):
        inside = np.flatnonzero(whole(offsets, n))
        yield n, _key(window_hashes(Words(chars, begins, begins, offsets, data), n)[inside], n), owner[inside]


def learn_languages(labelled: DataFrame, texts_per_language: int = 1000, least: int = 2) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without a text or language teach nothing.

    About ``texts_per_language`` different texts of each language are used,
    each once, chosen by a hash of their content, which bounds the model
    whatever the corpus holds.
    Words and sequences seen fewer than ``least`` times are left out.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    sizes = labelled.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod("hash", F.lit(1_000_003)) / 1_000_003
    drawn = labelled.join(F.broadcast(sizes), "lang").where(share < texts_per_language / F.col("n"))
    sample = drawn.dropDuplicates(["lang", "hash"]).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                langs = np.array(rows.column("lang").to_pylist(), dtype=object)
                for lang in sorted(set(langs)):
                    words = _letters(rows.column("text").filter(pa.array(langs == lang)))
                    distinct, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                    found = [(0, _key(distinct, 0), times)]
                    if len(first):
                        found += [(n, keys, times[owner]) for n, keys, owner in _sequences(words, first)]
                    for n, keys, counts in found:
                        keys, place = np.unique(keys, return_inverse=True)
                        counts = np.bincount(place, counts, len(keys)).astype(np.int64)
                        same = pa.array([lang] * len(keys), pa.string())
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), n, np.int32)), pa.array(keys.view(np.int64)), same, pa.array(counts)], names=["length", "key", "lang", "times"])

    counted = sample.transform(map_batches, count, "length int, key bigint, lang string, times bigint").groupBy("length", "key", "lang").agg(F.sum("times").alias("times"))
    table = counted.where(F.col("times") >= least).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    keys, row = np.unique(table.column("key").to_numpy().view(np.uint64), return_inverse=True)
    column = np.searchsorted(languages, table.column("lang").to_pylist()) if languages else np.zeros(0, dtype=int)
    counts = np.zeros((len(keys), len(languages)))
    counts[row, column] = table.column("times").to_numpy()
    length = np.zeros(len(keys), dtype=int)
    length[row] = table.column("length").to_numpy()
    totals = np.stack([counts[length == n].sum(axis=0) for n in range(LONGEST + 1)]) if len(keys) else np.zeros((LONGEST + 1, 0))
    return LanguageModel(languages, keys, (np.log(counts + 0.5) - np.log(totals[length] + 1)).astype(np.float32))


def _word_scores(model: LanguageModel, words: Words, first: np.ndarray) -> np.ndarray:
    """Log frequencies per language of distinct words; all zero where nothing of a word is known."""
    at, known = model.find(_key(words.hashes[first], 0))
    scores = np.zeros((len(first), len(model.languages)), dtype=np.float64)
    scores[known] = model.weights[at[known]]
    left = np.flatnonzero(~known)
    if len(left):
        open_ones = np.ones(len(left), dtype=bool)
        for _, keys, owner in _sequences(words, first[left]):
            at, known = model.find(keys)
            use = known & open_ones[owner]
            n = np.bincount(owner[use], minlength=len(left))
            for k in range(len(model.languages)):
                scores[left, k] += np.bincount(owner[use], model.weights[at[use], k], len(left)) / np.maximum(n, 1)
            open_ones &= n == 0
    return scores


def _common_letters(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Per text: the share of its letters that are common in a learned language."""
    words = _letters(pc.replace_substring_regex(texts, r"[^\pL\pM]+", " "))
    _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    if not len(first) or not model.languages:
        return np.zeros(len(texts))
    [(_, keys, owner)] = _sequences(words, first, 1)
    at, known = model.find(keys)
    common = known & (model.weights[at].max(axis=1) >= COMMON)
    counts = np.stack([np.bincount(owner, x, len(first))[place] for x in (common, np.ones(len(owner)))])
    sums = np.diff(np.concatenate([np.zeros((2, 1)), counts.cumsum(axis=1)], axis=1)[:, words.offsets])
    return sums[0] / np.maximum(sums[1], 1)


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred", score: str = "score", least_common: float = 0.0
) -> DataFrame:
    """``docs`` with the most likely language of each text and a score from 0 to 1.

    Each word adds its log frequency per language.  An unseen word adds the
    mean of its longest known character sequences: those of 5 characters,
    else of 4, and so on.  The score is the language's probability as if the
    text had at most ten words.  Texts that are null or have no letter are
    ``und`` with score 0, and so is everything when no language was learned.
    Ties go to the language first in the alphabet.  Columns that ``docs``
    already has under the names ``lang`` and ``score`` are replaced.  Texts of
    which a smaller share than ``least_common`` of the letters is common in a
    learned language are left out.
    """
    docs = docs.drop(lang, score)
    schema = T.StructType([*docs.schema.fields, T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                if least_common > 0:
                    rows = rows.filter(pa.array(_common_letters(model, rows.column(text)) >= least_common))
                words = _letters(rows.column(text))
                lettered = pc.match_substring_regex(rows.column(text), r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
                names, sure = np.full(len(rows), UNKNOWN, dtype=object), np.zeros(len(rows))
                if model.languages:
                    _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
                    by_word = _word_scores(model, words, first)
                    sums = np.zeros((len(rows), len(model.languages)))
                    full = np.flatnonzero(np.diff(words.offsets))
                    if len(full):
                        sums[full] = np.add.reduceat(by_word[place], words.offsets[full], axis=0)
                    n = np.diff(words.offsets)[:, None]
                    scaled = sums * (np.minimum(n, 10) / np.maximum(n, 1))
                    scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
                    best = sums.argmax(axis=1)
                    names[lettered] = np.array(model.languages, dtype=object)[best[lettered]]
                    sure[lettered] = (scaled[np.arange(len(rows)), best] / scaled.sum(axis=1))[lettered]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(sure)], names=schema.names)

    return docs.transform(map_batches, predict, schema)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang, ...) whose language can be told, with ``lang`` set to it.

    The labels that ``docs`` has teach the model.  Texts without any letter
    go, and so do texts in a script that no learned language uses: those of
    which fewer than half the letters are common in one.  Other languages in
    a learned script are not told apart from the learned ones.
    """
    # one pass in Python: a second one would double the Python workers of an executor
    found = with_language(docs, learn_languages(docs), lang="__lang", score="__score", least_common=0.5)
    return found.where(F.col("__lang") != UNKNOWN).select(*[F.col("__lang").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def document_languages(spark, data_dir: str) -> DataFrame:
    """Per document: the predicted language; every fifth document by hash of its id is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return with_language(texts, model).drop("text")
