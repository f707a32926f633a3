"""Picking the first row of a group under a total order, skew-safely.

A window ``row_number() == 1`` puts a whole group in one task.  The min of a
struct of the ordering keys is an ordinary aggregate instead: it combines on
the map side, so even a group holding a third of all rows crosses the
shuffle as one partial result per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (ascending, nulls last).

    Rows equal in every ordering key are interchangeable; pass every column
    in ``order`` to make the choice deterministic.  A column given by its name is
    moved once, as ordering key and as part of the row.
    """
    sort_keys, kept = [], {k: F.col(f"_g{i}") for i, k in enumerate(keys)}
    for i, c in enumerate(order):
        if isinstance(c, str):
            if c in kept:
                continue
            kept[c] = F.col(f"_best._v{i}")
            c = F.col(c)
        sort_keys += [c.isNull().alias(f"_n{i}"), c.alias(f"_v{i}")]
    rest = [c for c in df.columns if c not in kept]
    kept |= {c: F.col(f"_best.{c}") for c in rest}
    return (
        df.groupBy(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)])
        .agg(F.min(F.struct(*sort_keys, *rest)).alias("_best"))
        .select(*[kept[c].alias(c) for c in df.columns])
    )
