"""Repeated windows against a plain count of every window."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

from nimbus.llm.repeats import remove_repeats, repeated_text
from nimbus.sources.tables import read_table

BLANKS = re.compile("[ \t-\r]+")


def split(text: str | None) -> list[str]:
    return [w for w in BLANKS.split(text or "") if w]


def expected(texts: list[str | None], size: int) -> list[list[bool]]:
    words = [split(t) for t in texts]
    counts = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    removed = [[False] * len(w) for w in words]
    for w, gone in zip(words, removed):
        for i in range(len(w) - size + 1):
            if counts[tuple(w[i : i + size])] > 1:
                gone[i : i + size] = [True] * size
    return removed


def check_report(spark, folder):
    docs = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    got = sorted(tuple(r) for r in repeated_text(spark, folder).collect())
    want = []
    for (doc_id, text), gone in zip(docs, expected([t for _, t in docs], 35)):
        kept = " ".join(w for w, g in zip(split(text), gone) if not g)
        want.append((doc_id, len(gone), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sum(w[2] for w in want) > 0
    assert got == sorted(want)


def test_report_equals_plain_count(spark, sf001):
    check_report(spark, sf001)


def test_report_with_nulls_and_repeated_rows(spark, odd):
    check_report(spark, odd)


def test_windows_of_small_texts(spark):
    # made-up words; a small vocabulary gives repeats of all lengths, also periodic ones
    dice = random.Random(5)
    texts: list[str | None] = [None, "", "a", "a b " * 40, "x\ty\n" * 9, "x y"]
    for _ in range(60):
        texts.append(" ".join(dice.choice("abcde") for _ in range(dice.randrange(40))))
    passage = " ".join(f"w{k}" for k in range(30))
    texts += [f"n{k} {passage} m{k}" for k in range(20)] + ["word " * 3000, "é ü 東京 " * 4]
    for size in (1, 2, 3, 6, 13, 100, 300):
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "body")
        frame = frame.selectExpr("doc_id", "body", "'x' as text", "1 as doc", "2 as found")
        got = {r["doc_id"]: r["body"] for r in remove_repeats(frame.repartition(3), size, text="body").collect()}
        for k, gone in enumerate(expected(texts, size)):
            kept = [w for w, g in zip(split(texts[k]), gone) if not g]
            assert (k not in got) == (len(gone) > 0 and not kept), k
            if k in got:
                assert split(got[k]) == kept
                assert any(gone) or got[k] == texts[k]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert remove_repeats(frame).collect() == []
