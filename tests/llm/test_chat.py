"""Chat formatting: exact round trips."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from nimbus.llm.chat import CONTROL_STRINGS, conversation_digests, format_conversations, read_turns
from nimbus.sources.tables import read_table


def order(row):
    return tuple((v is not None, v) if v is not None else (False, 0) for v in (row[0],)), row[1] or "", row[2] or ""


def expected(rows: list[tuple]) -> dict:
    out: dict = {}
    for conv_id, turn, role, text in rows:
        out.setdefault(conv_id, []).append((turn, role, text))
    return {c: [(r or "", t or "") for _, r, t in sorted(turns, key=order)] for c, turns in out.items()}


def check(spark, turns):
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    want = expected(rows)
    formatted = F.array_join("segments.text", "")
    got = format_conversations(turns).select("conv_id", "segments", formatted.alias("f"), read_turns(formatted).alias("turns")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == want
    for r in got:
        assert r["f"].count("<|role|>") == len(list(groupby(want[r["conv_id"]], key=lambda t: t[0])))
        assert sum(s["loss"] for s in r["segments"]) == sum(role == "assistant" for role, _ in want[r["conv_id"]])


def test_tables_come_back(spark, sf001, odd):
    for folder in (sf001, odd):
        check(spark, read_table(spark, folder, "conversations"))


def test_control_strings_inside_texts(spark):
    # made-up chat turns that hold the marks of this and other templates
    texts = [*CONTROL_STRINGS, "".join(CONTROL_STRINGS), "<⁠|end|>", "<⁠⁠/s>", "[[INST]", "<", "|end|>", "<|", "$1 \\ \\E", None, "", "a" * 200_000]
    rows = [(k % 3, k // 3, role, text) for k, text in enumerate(texts) for role in ("user", "assistant", None, "<|end|>")]
    rows += [(None, None, "assistant", "no id"), (7, 1, "user", "same"), (7, 1, "user", "same")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns", "2 as segments")
    check(spark, frame)
    unmarked = format_conversations(frame).select(F.explode("segments").alias("s")).where("s.loss").select("s.text").collect()
    assert not [r for r in unmarked for c in CONTROL_STRINGS if c in r["text"]]


def test_digests_of_no_turns(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
