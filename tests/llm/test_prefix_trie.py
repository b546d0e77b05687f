"""The conversation trie against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from nimbus.llm.prefix_trie import SpillingQueue, conversation_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[: len(n)] == n and len(m) > len(n) for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("shards, queue", [(2, 3), (512, 200_000), (10**9, 3)])
def test_equals_plain_trie(spark, shards, queue):
    dice = random.Random(shards)
    turn = lambda: (dice.choice(["user", "assistant", ""]), dice.choice(["", "é", "hi", "a\nb", "x" * 50]))
    hot = [("user", "hello"), ("assistant", "how can I help?")]
    conversations = {k * 40_000 - 90_000: [*(hot if dice.random() < 0.4 else []), *(turn() for _ in range(dice.randrange(5)))] for k in range(150)}
    conversations |= {7: [], 8: [], 9: [("user", "long")] * 40}
    rows = [*conversations.items(), (None, hot), (8, []), (10, None), (11, [None, (None, None)])]
    conversations |= {10: [], 11: [("", ""), ("", "")]}
    frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").repartition(4)
    got = conversation_trie(frame, shards, queue).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1])) == expected(conversations)


def test_shards_of_different_depths_share_a_task(spark):
    """Many more shards than tasks: subtrees right below the root and below a long common beginning."""
    common = [("user", "hello"), ("assistant", "how can I help?"), ("user", "a poem")]
    conversations = {c: (common if c % 2 else []) + [("user", str(c))] + [("assistant", "ok")] * (c % 4) for c in range(120)}
    frame = spark.createDataFrame([*conversations.items()], "conv_id long, turns array<struct<role:string,text:string>>")
    got = conversation_trie(frame, shards=20).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1])) == expected(conversations)


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert conversation_trie(frame).collect() == []


def test_queue_returns_spilled_messages_in_order(scratch):
    dice = random.Random(4)
    queue, waiting = SpillingQueue(scratch, limit=5), {}
    for level in range(-6, 1):
        for n in range(30):
            key, message = (level + dice.randrange(3), bytes([dice.randrange(20)])), (n, n * n)
            queue.push((*key, *message))
            waiting.setdefault(key, []).append(message)
        for key in sorted(k for k in waiting if k[0] == level):
            assert sorted(queue.take(*key)) == sorted(waiting.pop(key))
    assert queue.runs and not list(queue.take(9, b""))
