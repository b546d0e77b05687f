"""Words of Arrow text columns as 64-bit hashes, computed with numpy.

Deduplication and decontamination compare word sequences, never the words
themselves, so a whole Arrow batch is turned into one array of word hashes at
once.  A word's hash is a polynomial over its bytes with a random 64-bit value
per byte; two different words (or word sequences) collide with probability of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: the blank and the ASCII control blanks.
BLANKS = frozenset([0x20, *range(0x09, 0x0E)])
# Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = frozenset(b for b in range(128) if not chr(b).isalnum())

# Bytes hashed at once: each takes several 8-byte numbers meanwhile, in every Python worker.
_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_ALL = (1 << 64) - 1
_byte_values = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of a run of texts; text ``k`` owns words ``offsets[k]:offsets[k + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= _STEP
    x ^= x >> np.uint64(29)
    x *= np.uint64(_BASE)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_forward = _powers(_BASE, _PIECE)
_backward = _powers(pow(_BASE, -1, 1 << 64), _PIECE)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with at most ``max_bytes`` of text each, or one row."""
    texts = batch.column(column)
    at = np.concatenate([[0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))])
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's offset in it; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, separators: frozenset[int] = BLANKS, lower: bool = False) -> Words:
    """Maximal runs of bytes outside ``separators``; ``lower`` folds A-Z into a-z."""
    data, bounds = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, dtype=np.int64), data)
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins[first] = inside[first]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(hash_ranges(data, starts, ends, lower), starts, ends, np.searchsorted(starts, bounds), data)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes of each range; the ranges are in order and don't overlap."""
    values = _byte_values.copy()
    if lower:
        values[65:91] = values[97:123]
    out = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        lo = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, lo + _PIECE, side="right")))
        n = int(ends[b - 1] - lo)
        forward, backward = (_forward, _backward) if n <= _PIECE else (_powers(_BASE, n), _backward)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[data[lo : lo + n]] * forward[:n], out=sums[1:])
        s, e = starts[a:b] - lo, ends[a:b] - lo
        out[a:b] = (sums[e] - sums[s]) * backward[s]
        a = b
    return mix(out + (ends - starts).astype(np.uint64))


def widen(hashes: np.ndarray, size: int, to: int) -> np.ndarray:
    """Hashes of windows of ``to`` words from those of ``size`` words (``size <= to <= 2 * size``).

    A longer window is its first and its last ``size`` words, which overlap
    where ``to`` is less than double.  Windows run over text boundaries;
    ``whole`` tells which of them lie in one text.
    """
    shift = to - size
    if len(hashes) <= shift:
        return hashes[:0]
    return mix(hashes[: len(hashes) - shift] * _STEP + hashes[shift:])


def window_hashes(words: Words, size: int) -> np.ndarray:
    """The hash of the window of ``size`` words that starts at each word."""
    out, have = words.hashes, 1
    while have < size:
        to = min(size, 2 * have)
        out, have = widen(out, have, to), to
    return out


def whole(offsets: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words by its first word: does it lie in one text?"""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    n = max(0, len(ends) - size + 1)
    return np.arange(n) + size <= ends[:n]


def sliding_first_min(values: np.ndarray, size: int) -> np.ndarray:
    """Index of the first smallest value in each run of ``size`` values."""
    at, have = np.arange(len(values)), 1
    while have < size:
        to = min(size, 2 * have)
        if len(at) <= to - have:
            return at[:0]
        left, right = at[: len(at) - (to - have)], at[to - have :]
        at, have = np.where(values[left] <= values[right], left, right), to
    return at


def covered(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges ``first[k]`` to ``last[k]`` (exclusive)?"""
    steps = np.bincount(first, minlength=n + 1)[: n + 1] - np.bincount(last, minlength=n + 1)[: n + 1]
    return np.cumsum(steps)[:n] > 0


def without_words(words: Words, bounds: np.ndarray, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the removed words and the separators after them; all else stays as it is.

    ``bounds`` are the offsets of the texts in ``words.data``.  Returns bytes
    and offsets of the new texts.
    """
    ends = np.append(words.starts[1:], len(words.data))
    last = words.offsets[1:][np.diff(words.offsets) > 0] - 1
    ends[last] = bounds[1:][np.diff(words.offsets) > 0]
    keep = ~covered(len(words.data), words.starts[removed], ends[removed])
    return words.data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def joined_words(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text joined by one blank, as bytes and offsets."""
    data, mask = words.data.copy(), covered(len(words.data), words.starts[kept], words.ends[kept])
    owner = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))[kept]
    later = words.starts[kept][1:][owner[1:] == owner[:-1]] - 1
    data[later], mask[later] = 0x20, True
    lengths = np.zeros(len(words.offsets) - 1, dtype=np.int64)
    np.add.at(lengths, owner, (words.ends - words.starts)[kept])
    counts = np.bincount(owner, minlength=len(lengths))
    return data[mask], np.concatenate([[0], np.cumsum(lengths + np.maximum(counts - 1, 0))])


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """UTF-8 bytes and offsets as an Arrow string column."""
    sized = pa.py_buffer(offsets.astype(np.int64).tobytes())
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, sized, pa.py_buffer(data.tobytes())]).cast(pa.string())
