"""Benchmark passages in texts against a search for every window of every item."""

from __future__ import annotations

import random
import re

import pytest
from made_up import frame

from billwatch.llm import benchmark_passages as passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text: str | None, items: list[tuple], window: int) -> tuple[set[int], set]:
    """Places of words inside any window of an item, and the items."""
    words, hit, found = words_of(text), set(), set()
    for item, content in items:
        own = words_of(content)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return hit, found - {None}


@pytest.fixture(scope="module")
def made_up() -> tuple[list, list]:
    """Few different words, so that windows overlap and items share passages."""
    rng = random.Random(3)
    some = lambda n: "".join(rng.choice(["a", "B", "c", "É", "7"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, some(rng.choice([2, 3, 6, 9, 30]))) for i in range(12)] + [(3, None), (4, ""), (None, some(5)), (5, "..")]
    return items + items[:3], [some(rng.choice([1, 5, 40, 200])) for _ in range(150)] + [None, "", "!", "a" * 9000]


@pytest.mark.parametrize("block", [passages.BLOCK_WORDS, 60])
def test_matches(spark, made_up, monkeypatch, block):
    # With small pieces and blocks, several automata share the work.
    monkeypatch.setattr(passages, "BLOCK_WORDS", block)
    monkeypatch.setattr(passages, "PIECE_WORDS", 7)
    items, texts = made_up
    table = spark.createDataFrame(items, "item_id bigint, text string")
    rows = passages.with_matches(frame(spark, texts), table, window=4).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, found = texts[row["doc"]["doc_id"]], row["matches"]
        hit, named = plain(text, items, 4)
        assert {w for s in found["spans"] for w in range(s["start"], s["end"])} == hit
        assert (found["n_words"], found["items"]) == (len(words_of(text)), sorted(named))


def test_cut_texts(spark):
    item = "What is the tallest bridge over the river?"
    texts = [f"Before it. {item.upper()} After it, and some more words.", item, "No match", None, ""]
    docs = frame(spark, texts)
    table = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    left = {r["doc_id"]: r["text"] for r in passages.without_benchmark(docs, table).collect()}
    assert left == {0: "Before it. ? After it, and some more words.", 2: "No match", 3: None, 4: ""}


def test_no_items(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert passages.without_benchmark(frame(spark, ["a b", None]), none).count() == 2
