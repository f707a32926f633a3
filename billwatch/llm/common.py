"""What the corpus operations share: words, staging and per-text Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwatch.session import scratch_path

# A word is a run of characters other than blank and the ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Cuts the lineage: later jobs read the table, also after an executor that
    computed part of it is lost, and nothing is computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(
    make: Callable[[], Callable[[str], Any]], returns: str, arrow_type: pa.DataType
) -> Callable[..., Column]:
    """A column function applying a Python function to each whole text.

    ``make`` runs once per task and returns the function, so tables and caches
    are built once.  Null texts are passed as empty.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for texts in batches:
            yield pa.array([one(t.as_py() or "") for t in texts], type=arrow_type)

    return F.arrow_udf(apply, returnType=returns)
