"""Sets of word shingles and their MinHash keys for whole Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from nimbus.llm.words import Words, mix, split_words, whole, window_hashes


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, sorted, A-Z folded.

    Returns all sets one after another and the offsets of each.  A text with
    fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words = split_words(texts, lower=True)
    counts = np.diff(words.offsets)
    hashes = window_hashes(words, size)[whole(words.offsets, size)]
    owner = np.repeat(np.arange(len(texts)), np.maximum(counts - size + 1, 0))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        hashes = np.concatenate([hashes, [_sequence(words, k) for k in short]]).astype(np.uint64)
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def _sequence(words: Words, k: int) -> np.uint64:
    """One hash for all words of text ``k``, apart from those of other lengths."""
    own = words.hashes[words.offsets[k] : words.offsets[k + 1]]
    out = np.full(1, len(own), dtype=np.uint64)
    for h in own:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + h)
    return out[0]


def min_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """``n`` minimum hashes of each set, as an array (sets, n); empty sets get zeros."""
    seeds = np.random.default_rng(7_919).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(offsets) - 1, n), dtype=np.uint64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        for k, seed in enumerate(seeds):
            # the high half of an odd multiple orders the set anew for each seed
            out[full, k] = np.minimum.reduceat(((hashes ^ seeds[k - 1]) * seed) >> np.uint64(16), offsets[full])
    return out


def pair_halves(minima: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Two collections of keys (sets, groups), each of ``rows`` minima.

    Every pair of a key of the first and one of the second is the key of one
    table, so ``g`` keys on either side make ``g * g`` tables.
    """
    groups = minima.shape[1] // (2 * rows)
    seeds = mix(np.arange(1, minima.shape[1] + 1, dtype=np.uint64))
    keys = mix(minima + seeds).reshape(len(minima), 2, groups, rows).sum(axis=3, dtype=np.uint64)
    return keys[:, 0], keys[:, 1]
