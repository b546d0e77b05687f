"""Separator scan against a plain split of small made-up token files."""

from __future__ import annotations

import random

import numpy as np
import pytest

from nimbus.llm.token_files import document_lengths


def expected(name, ids, separator):
    out, first = [], 0
    for at, token in enumerate(ids):
        if token == separator:
            out.append((name, len(out), first, at - first, True))
            first = at + 1
    return out + ([(name, len(out), first, len(ids) - first, False)] if first < len(ids) else [])


@pytest.mark.parametrize("width", [2, 4])
def test_documents_over_block_borders(spark, scratch, width):
    dice = random.Random(width)
    files, want = [], []
    for k, n in enumerate([0, 1, 7, 8, 64, 500, 501]):
        # 0x0707 and its neighbours hold the separator's bytes out of step
        ids = [dice.choice([7, 7 << 8, 1799, 3, 4, 5, 6, 9]) for _ in range(n)]
        if k == 5:
            ids = [3] * 500
        path = f"{scratch}/{k}.bin"
        np.array(ids, dtype=f"<u{width}").tofile(path)
        files.append(path if k % 2 else f"file://{path}")
        want += expected(files[-1], ids, 7)
    got = document_lengths(spark, files, 7, width, block_tokens=8)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_files_and_broken_file(spark, scratch):
    assert document_lengths(spark, [], 1).collect() == []
    with open(f"{scratch}/odd.bin", "wb") as f:
        f.write(b"abc")
    with pytest.raises(Exception, match="whole number of ids"):
        document_lengths(spark, [f"{scratch}/odd.bin"], 1)


def test_a_block_of_very_many_documents(spark, scratch):
    n = 1_000_000
    np.tile(np.array([5, 7], dtype="<u2"), n).tofile(f"{scratch}/short.bin")
    got = document_lengths(spark, [f"{scratch}/short.bin"], 7).selectExpr("count(*)", "sum(n_tokens)", "max(document)", "sum(first)", "every(closed)").first()
    assert tuple(got) == (n, n, n - 1, n * (n - 1), True)
