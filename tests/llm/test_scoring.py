"""Scores against a plain dictionary model with the same smoothing."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nimbus.llm import scoring as module
from nimbus.llm.scoring import document_scores, score_texts
from nimbus.sources.tables import read_table


class PlainModel:
    """Counts of all sequences in dictionaries; chances by recursion."""

    def __init__(self, texts, order, strength=2.0, exponent=0.9):
        self.order, self.strength, self.exponent = order, strength, exponent
        self.seen = Counter()
        for text in texts:
            words = self.tokens(text)
            self.seen.update(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
        single = {k: v for k, v in self.seen.items() if len(k) == 1}
        self.n, self.v = sum(single.values()), len(single)

    @staticmethod
    def tokens(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", folded), None]

    def chance(self, before, word):
        if not before:
            return (self.seen[(word,)] + 1) / (self.n + self.v + 1)
        shorter, c = self.chance(before[1:], word), self.seen[before]
        left = self.strength * c**self.exponent
        return (self.seen[(*before, word)] + left * shorter) / (c + left) if c else shorter

    def score(self, text):
        words = self.tokens(text)
        return sum(math.log10(self.chance(tuple(words[max(0, i + 1 - self.order) : i]), w)) for i, w in enumerate(words))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(module, "BLOCK_BYTES", 200)
    dice = random.Random(order)
    texts = [" ".join(dice.choices(["a", "b", "B", "cc", "É", "é"], k=dice.randrange(12))) for _ in range(60)]
    rows = [(k, t, dice.random() < 0.6) for k, t in enumerate([*texts, None, "", "  \n", "unknown words a b", "a b " * 300])]
    rows += [rows[3], (None, "a b cc", True), (900, "a a a", None)]
    model = PlainModel([t for _, t, learned in rows if learned], order)
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, block boolean").repartition(5), F.col("block"), order).collect()
    assert len(got) == len(rows)
    key = lambda r: (r[0] is None, r[0])
    for r, (doc, text, _) in zip(sorted(got, key=key), sorted(rows, key=key)):
        words = model.tokens(text)
        assert r["doc_id"] == doc and r["n_tokens"] == len(words) and r["train_tokens"] == model.n
        assert r["n_known"] == sum(model.seen[(w,)] > 0 for w in words)
        assert math.isclose(r["base_score"], sum(math.log10(model.chance((), w)) for w in words), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["score"], model.score(text), rel_tol=1e-9, abs_tol=1e-9)
    before = ("a", "b")[: order - 1]
    total = sum(model.chance(before, k[0]) for k in model.seen if len(k) == 1) + model.chance(before, "never seen")
    assert math.isclose(total, 1)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(frame, F.lit(False)).first()
    assert tuple(row) == (1, 3, 0, 0, 0.0, 0.0)
    assert score_texts(frame.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    held = lambda doc: doc is not None and zlib.crc32(str(doc).encode()) % 7 == 2
    model = PlainModel([r["text"] for r in docs if not held(r["doc_id"])], 2)
    got = document_scores(spark, folder).collect()
    want = sorted((r["doc_id"], round(model.score(r["text"]), 5)) for r in docs)
    assert sorted((r["doc_id"], round(r["score"], 5)) for r in got) == want
    unseen = [r for r in got if r["held_out"]]
    assert len(unseen) == sum(held(r["doc_id"]) for r in docs) and {r["train_tokens"] for r in got} == {model.n}
    # contexts must help on texts that were not learned
    assert sum(r["score"] for r in unseen) > 0.9 * sum(r["base_score"] for r in unseen)
