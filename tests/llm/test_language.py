"""Language identification: accuracy on documents held out from learning, and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nimbus.llm.language import document_languages, keep_known_languages, learn_languages, with_language
from nimbus.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_held_out_accuracy(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = document_languages(spark, folder)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    docs = read_table(spark, folder, "documents")
    assert found.count() == docs.count()
    judged = found.join(docs, "doc_id").where("held_out and lang is not null and text is not null")
    right, n = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_texts(spark):
    # made-up sentences
    taught = [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("the end", None), (None, "fr")]
    model = learn_languages(spark.createDataFrame(taught, "text string, lang string"), least=1)
    assert model.languages == ["de", "en"]
    rows = [(1, "THE cats!"), (2, "Die Hunde"), (3, None), (4, ""), (5, "12 % — 。"), (6, "東京"), (7, "katzen " * 50_000)]
    frame = spark.createDataFrame(rows, "id long, body string").selectExpr("*", "'x' as text", "'y' as lang", "'z' as Score")
    found = with_language(frame, model, text="body")
    assert found.columns == ["id", "body", "text", "lang", "lang_pred", "score"]
    got = {r["id"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert [got[k][0] for k in (1, 2, 3, 4, 5, 7)] == ["en", "de", "und", "und", "und", "de"]
    assert got[3] == ("und", 0.0) and got[6] == ("de", 0.5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_in_learned_languages_stay(spark, request, folder):
    docs = read_table(spark, request.getfixturevalue(folder), "documents")
    assert keep_known_languages(docs).count() == docs.where(r"text rlike '\\p{L}'").count()


def test_texts_in_unknown_scripts_go(spark):
    # made-up sentences
    taught = [(k, text, lang) for k, (text, lang) in enumerate([("the cat — and “the dog”", "en"), ("der Hund — und die Katze", "de")] * 2)]
    kept = [(10, "the end 😀😀😀😀😀😀😀😀😀😀", None), (11, "the cat and 東京", None)]
    gone = [(20, "東京", None), (21, "Это — “кот” и собака", None), (22, "今日は東京で“晴れ”です。the を見る", None), (23, "12 %", None), (24, None, None)]
    docs = spark.createDataFrame(taught + kept + gone, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in keep_known_languages(docs).collect()) == [0, 1, 2, 3, 10, 11]


def test_documents_pass_through_python_once(spark, capsys):
    # made-up sentences; each further pass takes another Python worker for every running task
    docs = spark.createDataFrame([(1, "the cat and the dog", "en")], "doc_id long, text string, lang string")
    keep_known_languages(docs).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_copies_teach_once(spark):
    # made-up sentences
    texts = [(f"the cat number {'abcdefghij'[k]} and the dog", "en") for k in range(10)]
    once, often = (learn_languages(spark.createDataFrame(texts + texts[:1] * n, "text string, lang string"), texts_per_language=10) for n in (0, 50))
    assert once.keys.tolist() == often.keys.tolist() and once.weights.tolist() == often.weights.tolist()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert learn_languages(docs).languages == []
    assert keep_known_languages(docs).collect() == [] and keep_known_languages(docs.limit(0)).collect() == []
