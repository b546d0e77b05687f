"""Word hashes: their memory, and words longer than what is hashed at once."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from nimbus.llm.words import split_words


def test_hashing_needs_little_more_than_the_text():
    texts = pa.array(["several words of a text " * 40_000])
    tracemalloc.start()
    try:
        words = split_words(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(words.hashes) == 200_000
    assert most < 16 * len(texts[0].as_py())


def test_long_words_have_the_same_hash_anywhere():
    long = "x" * 100_000 + "y"
    hashes = split_words(pa.array([f"a {long} b", f"{'c ' * 70_000}{long}", "a b"])).hashes
    assert hashes[1] == hashes[3 + 70_000] and list(hashes[-2:]) == [hashes[0], hashes[2]]
