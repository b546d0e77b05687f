"""Source mixing: budgets by hand, and a plain walk through each leaf's epochs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from nimbus.llm.mixing import leaf_budgets, mix_sources, mixed_documents


def test_shortages_go_to_siblings_first():
    sizes = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    # a and b get 60 each; x can take 10 only, so y takes 50
    assert leaf_budgets(sizes, {}, 120, 1) == {("a", "x"): 10, ("a", "y"): 50, ("b", "z"): 60}
    # a can take 110 of its 135 only; b gets the rest
    assert leaf_budgets(sizes, {("a",): 3}, 180, 1) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 70}
    assert leaf_budgets(sizes, {("b",): 0}, 50, 1) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 0}
    assert leaf_budgets(sizes, {}, 10_000, 2) == {("a", "x"): 20, ("a", "y"): 200, ("b", "z"): 200}
    assert leaf_budgets({}, {}, 10, 1) == {}


def test_prefixes_of_seeded_epochs(spark):
    dice = random.Random(4)
    rows = [(k, " ".join("w" * dice.randrange(9)), dice.choice(["en", "de", None]), dice.choice(["a", "a", "a", "b"])) for k in range(400)]
    rows += [(None, "no id", "en", "a"), (1000, None, "en", "b"), (1001, "", "fr", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as path", "2 as tokens", "3 as epochs")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    weights = {("en",): 1.0, ("de",): 5.0}
    got = mix_sources(docs.repartition(4), levels, weights, share=0.7, max_epochs=3, seed=9)
    assert got.columns == [*docs.columns, "copies"]
    copies = {r["doc_id"]: r["copies"] for r in got.collect()}

    size = lambda text: len((text or "").split())
    leaves = defaultdict(list)
    for doc_id, text, lang, source in rows:
        leaves[(lang or "", source)].append((doc_id, size(text)))
    sizes = {p: sum(n for _, n in docs) for p, docs in leaves.items()}
    want: dict = defaultdict(int)
    for path, budget in leaf_budgets(sizes, weights, 0.7 * sum(sizes.values()), 3).items():
        epoch, left = 0, budget
        while left > 1e-9 and sizes[path]:
            ids = spark.createDataFrame([(d, n) for d, n in leaves[path]], "id long, n int")
            order = ids.orderBy(F.xxhash64(F.lit(9), F.lit(epoch), F.col("id"))).collect()
            if left >= sizes[path]:
                order, left = order, left - sizes[path]
                for r in order:
                    want[r["id"]] += 1
            else:
                for r in order:
                    want[r["id"]] += 1
                    left -= r["n"]
                    if left <= 0:
                        break
            epoch += 1
    assert copies == dict(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert mix_sources(docs, {"lang": F.col("lang")}, {}).collect() == []


def test_a_former_count_of_copies_is_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "x")], "doc_id long, text string, lang string, copies string")
    [row] = mix_sources(docs, {"lang": F.col("lang")}, {}, share=2.0).collect()
    assert row.asDict() == {"doc_id": 1, "text": "a b", "lang": "en", "copies": 2}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corpus_mix(spark, request, folder):
    rows = mixed_documents(spark, request.getfixturevalue(folder)).collect()
    assert rows and {r["copies"] for r in rows} <= {1, 2, 3, 4}
