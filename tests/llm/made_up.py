"""Made-up documents for the tests of corpus operations."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, id int, size string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["river", "stone", "garden", "window", "letter", "summer", "bridge", "copper", "silver", "market"]
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "s", "ed", "ing"]) for _ in range(words)) + "."


def frame(spark, texts: list, **columns):
    """Documents numbered from 0 with the given texts."""
    rows = [(i, t, columns.get("lang", "en"), columns.get("source", "s"), None, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
