"""Missing companions against rules found by counting every set of items."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations

from billwatch.plans import companions


def test_missing_companions(spark, tmp_path):
    rng = random.Random(2)
    held = {}
    for i in range(300):
        items = set(rng.sample("ABCDEFG", rng.randint(1, 3)))
        held[i] = items | ({"X"} if "A" in items and rng.random() < 0.8 else set()) | ({"Y"} if {"B", "C"} <= items and rng.random() < 0.9 else set())
    rows = [(i, date(2024, 1, 1), x) for i, items in held.items() for x in items for _ in range(rng.randint(1, 3))]
    rows += [(None, date(2024, 1, 1), "A"), (5, date(2024, 1, 1), None)]
    table = spark.createDataFrame(rows, "file_no bigint, txn_date date, item string").repartition(4)
    path = str(tmp_path / "rules")
    found = {(r["file_no"], r["missing_item"]): r["confidence"] for r in companions.companion_items(table, path).collect()}

    def count(items) -> int:
        return sum(set(items) <= b for b in held.values())

    rules = {}
    names = sorted(set().union(*held.values()))
    for both in (set(c) for n in range(2, 6) for c in combinations(names, n)):
        for companion in both:
            first = frozenset(both - {companion})
            together, alone = count(both), count(first)
            if together / len(held) >= companions.MIN_SUPPORT and together / alone >= companions.MIN_CONFIDENCE:
                rules[first, companion] = alone, together
    expected: dict = {}
    for (first, companion), (alone, together) in rules.items():
        for i, basket in held.items():
            if first <= basket and companion not in basket:
                expected[i, companion] = max(expected.get((i, companion), 0), together / alone)
    assert found == expected and found
    written = {(frozenset(r["items"]), r["companion"]): (r["with_items"], r["with_both"]) for r in spark.read.parquet(path).collect()}
    assert written == rules
