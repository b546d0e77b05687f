"""Overlap with test items against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

from nimbus.llm.decontamination import ITEM_BYTES, ItemAutomaton, benchmark_overlap, mark_overlap, remove_benchmark_text
from nimbus.sources.tables import read_table

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, size):
    windows: dict[tuple, set] = {}
    for name, text in items:
        w = split(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(name)
    out = []
    for text in texts:
        w, ids = split(text), set()
        hit = [False] * len(w)
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if (names := windows.get(tuple(w[i : i + n]))) is not None:
                    ids |= names
                    hit[i : i + n] = [True] * n
        out.append((hit, sorted(str(i) for i in ids if i is not None)))
    return out


def check_report(spark, folder):
    docs = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    got = sorted(tuple(r)[:6] for r in benchmark_overlap(spark, folder).collect())
    want = [
        (d, len(hit), sum(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), any(hit))
        for (d, _), (hit, ids) in zip(docs, expected([t for _, t in docs], items, 10))
    ]
    assert any(w[5] for w in want)
    assert got == sorted(want)


def test_report_equals_plain_search(spark, sf001):
    check_report(spark, sf001)


def test_report_with_nulls_and_repeated_rows(spark, odd):
    check_report(spark, odd)


def test_short_items_ties_and_several_passes(spark):
    # made-up texts over a small vocabulary
    dice = random.Random(3)
    draw = lambda n: " ".join(dice.choice(["a", "B", "c", "é", "7"]) for _ in range(n))
    texts = [None, "", "...", "A"] + [draw(dice.randrange(60)) for _ in range(80)]
    for items in ([(k, draw(n)) for k, n in enumerate([12, 9, 7, 12, 5])], [(1, "a b"), (1, "c c c"), (None, "7 7"), (4, None), (5, "")], [(9, "a")], []):
        left = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as spans")
        right = spark.createDataFrame(items, "item_id long, text string")
        for item_bytes in (1 << 20, 10):
            rows = mark_overlap(left.repartition(2), right, window=6, item_bytes=item_bytes).collect()
            assert len(rows) == len(texts)
            want = expected(texts, [i for i in items if i[1] is not None], 6)
            for r in rows:
                hit, ids = want[r["doc_id"]]
                got = [False] * len(hit)
                for s in r["overlap"]["spans"]:
                    got[s["first"] : s["last"]] = [True] * (s["last"] - s["first"])
                assert (got, r["overlap"]["items"]) == (hit, ids)


def test_cut_and_drop(spark):
    # made-up item and texts
    item = " ".join(f"i{k}" for k in range(12))
    own = " ".join(f"w{k}" for k in range(30))
    docs = [(1, f"{own}, {item}. The end", "en"), (2, item, "en"), (3, own, None), (4, None, "en"), (5, "", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_benchmark_text(frame, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert got == {1: (f"{own}, The end", "en"), 3: (own, None), 4: (None, "en"), 5: ("", None)}


def test_short_items_are_cut_whole(spark):
    # made-up items and text
    own = " ".join(f"w{k}" for k in range(30))
    items = spark.createDataFrame([(1, "Who wrote this long book?"), (2, "yes or no"), (3, "or not")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{own} who wrote this long book {own}"), (2, f"{own} yes or no or not {own}"), (3, f"{own} wrote this long book"), (4, "Yes or no")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_benchmark_text(docs, items).collect()}
    assert got == {1: f"{own} {own}", 2: f"{own} yes or no or not {own}", 3: f"{own} wrote this long book"}


def test_memory_of_the_largest_part():
    # made-up items of 500 kB in all; the automaton's size grows with them
    dice, size = random.Random(1), 500_000
    items = [(f"i{k}", [dice.randrange(1 << 60) if dice.random() < 0.3 else dice.randrange(2000) for _ in range(100)]) for k in range(size // 600)]
    tracemalloc.start()
    automaton = ItemAutomaton(items, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert automaton.find(items[5][1])[1] == {"i5"}
    assert peak * (ITEM_BYTES / size) < 300 << 20
