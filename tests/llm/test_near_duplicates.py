"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from nimbus.llm import near_duplicates as module
from nimbus.llm.components import connected_components
from nimbus.llm.near_duplicates import document_classes, drop_near_duplicates, near_duplicates
from nimbus.sources.tables import read_table


def shingles(text: str | None, size: int) -> frozenset:
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def expected(docs: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = {d: shingles(t, size) for d, t in docs}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    distinct: dict[frozenset, int] = {}
    for d in sorted(sets):
        if sets[d]:
            root[find(d)] = find(distinct.setdefault(sets[d], d))
    several = list(distinct.items())
    for k, (x, a) in enumerate(several):
        for y, b in several[:k]:
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= percent * (len(x) + len(y) - common):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return sorted((d, len(sets[d]), find(d), find(d) == d) for d, _ in docs)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classes_equal_all_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in document_classes(spark, folder).collect()) == expected(docs, 3, 85)


def test_chains_and_odd_rows(spark, monkeypatch):
    # made-up texts: chains in which neighbours are similar and the ends are not
    dice = random.Random(1)
    docs: list[tuple] = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (5, "one two"), (6, "word " * 5000)]
    for _ in range(12):
        words = [f"w{dice.randrange(10**6)}" for _ in range(150)]
        for _ in range(15):
            docs.append((len(docs) + 100, " ".join(words)))
            words[dice.randrange(150)] = f"n{dice.randrange(10**6)}"
            words[dice.randrange(150)] = f"n{dice.randrange(10**6)}"
    dice.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "1 as doc", "'x' as n")
    want = expected(docs, 5, 80)
    assert sorted(tuple(r) for r in near_duplicates(frame).collect()) == want
    # the same with every group split and every join shuffled
    monkeypatch.setattr(module, "STAR_MEMBERS", 3)
    monkeypatch.setattr(module, "LEFT_SHINGLES", 500)
    monkeypatch.setattr(module, "RIGHT_SHINGLES", 900)
    monkeypatch.setattr(module, "broadcast_if_small", lambda df: df)
    assert sorted(tuple(r) for r in near_duplicates(frame).collect()) == want
    left = drop_near_duplicates(frame)
    assert left.columns == frame.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(d for d, _, _, kept in want if kept)


def test_row_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == [(7, 1, 7, True), (None, 1, None, True), (None, 1, None, True)]
    assert drop_near_duplicates(docs).count() == 3
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_long_paths(spark):
    dice = random.Random(2)
    nodes = list(range(1000))
    dice.shuffle(nodes)
    paths = [nodes[i : i + 50] for i in range(0, 1000, 50)]
    links = spark.createDataFrame([(a, b) for p in paths for a, b in zip(p, p[1:])], "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == sorted((n, min(p)) for p in paths for n in p)
