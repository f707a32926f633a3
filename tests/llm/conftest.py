"""Small documents made up for the tests, with odd rows."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from made_up import SCHEMA, prose

@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, ties and repeated
    rows; the last three columns clash with names the operations use."""
    long = prose(0, 60_000)
    texts = [None, "", "  \n\t ", "one", long, long + " end", prose(1, 80), prose(1, 80), prose(2, 200), "x" * 50_000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 4 else None, None, "no", 7, "big") for i, t in enumerate(texts)]
    return rows + [rows[6], rows[6], (None, prose(1, 80), None, None, 5, None, None, None), (None, "two words", "de", "s1", 9, "", 1, "")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
