"""The trie of conversation openings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from billwatch.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        inner = {x[:-1] for x in members if x}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(x[:-1] == node for x in members if x),
                sum(x not in inner for x in below),
                sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def found_trie(spark, conversations: dict[int, list[tuple]]) -> list[tuple]:
    turns = [(c, i if i else None, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(turns, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(table, ids).collect()), key=str)


@pytest.mark.parametrize("block", [1, 3, 8])
def test_trie(spark, monkeypatch, block):
    # Turns made up for the test; some are empty, and many conversations are equal.
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rng = random.Random(block)
    turns = [("user", "hello"), ("assistant", "é"), ("", ""), ("user", "h" * 3000)]
    shared = [rng.choice(turns) for _ in range(9)]
    conversations = {c * 700 - 5000: shared[: rng.choice([0, 3, 6, 9])] + rng.choices(turns, k=rng.choice([0, 0, 1, 4])) for c in range(60)}
    conversations |= {c: shared for c in range(40)}
    assert found_trie(spark, conversations) == plain_trie(conversations)


def test_no_conversations(spark):
    assert found_trie(spark, {}) == []
