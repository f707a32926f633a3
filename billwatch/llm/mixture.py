"""Mixing sources to target weights.

Every document gets a hash-random key.  Documents of a source stand in key
order, and a running sum of their words says where the source's budget ends; a
budget beyond the source's size repeats it for whole passes first.  The order is
cut into fixed ranges of the key, so the running sum is a sum over the ranges
plus one within each range, and no source is ever gathered in one task.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwatch.llm.common import WORD, stage, text_or_empty

# Ranges of the random key in each source.
RANGES = 1024
MAX_PASSES = 2


def targets(sizes: DataFrame, weights: Sequence[int], share: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` in words.

    Sources ordered by code point, null last, take the weights in turn.  The
    targets add up to ``share`` of all words; one that would pass
    ``MAX_PASSES`` times its source stops there, and the excess is shared by
    weight among the others.  One row per source, so one task orders them.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (
        sizes.withColumn("place", place)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)))
        .withColumn("most", F.col("source_size") * MAX_PASSES)
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
    )
    # Sources stop in the order of fills_at.  level is the words per weight left
    # for a source and all after it once those before it have stopped; it rises
    # while sources stop and falls after the last, so its maximum holds.
    order = Window.orderBy("fills_at", "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    levelled = weighted.withColumn("level", level)
    return levelled.withColumn("settled", F.max("level").over(everything)).select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.col("settled")).alias("target"),
    )


def mix(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: id, ``size`` in words, ``source_size``,
    ``target``, ``taken`` words and ``copies``, the passes that touch the row.

    The taken words of a source add up to its target, rounded to a word: the
    document at the end of the budget gives only the words that still fit.  A
    null source is a source of its own; null and empty texts have no words and
    are never taken.  Keys depend on id and text alone, so reruns agree.  An
    empty table gives an empty result, and other columns are ignored.
    """
    text = text_or_empty(text_col)
    key = F.xxhash64(F.lit("mix"), F.col(id_col), text)
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            key.alias("key"),
            F.pmod(F.shiftright(key, 32), F.lit(RANGES)).cast("int").alias("range"),
        ),
        "mixture",
    )
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = stage(
        starts.alias("r")
        .join(
            targets(sizes, weights, share).alias("t"),
            F.col("r.source").eqNullSafe(F.col("t.source")),
        )
        .select("r.source", "range", "start", "source_size", "target"),
        "budgets",
    )
    within = Window.partitionBy("rows.source", "rows.range").orderBy("key", "id")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.col("rows.source").eqNullSafe(F.col("budgets.source")) & (
        F.col("rows.range") == F.col("budgets.range")
    )
    words = F.round("target").cast("long")
    passes = F.coalesce(F.floor(words / F.expr("nullif(source_size, 0)")), F.lit(0))
    last = F.greatest(
        F.lit(0), F.least(F.col("size"), words - passes * F.col("source_size") - F.col("before"))
    )
    return (
        rows.alias("rows")
        .join(budgets.alias("budgets"), same)
        .withColumn("before", F.col("start") + running - F.col("size"))
        .withColumn("passes", passes)
        .withColumn("last", last)
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            (F.col("passes") * F.col("size") + F.col("last")).cast("long").alias("taken"),
            F.when(F.col("size") == 0, 0)
            .otherwise(F.col("passes") + (F.col("last") > 0).cast("int"))
            .cast("int")
            .alias("copies"),
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix reads them: each row as often as passes touch it.

    The document at the end of a source's budget stays whole here.  Rows that
    share an id are taken as often as the one taken most.
    """
    copies = mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    joined = docs.alias("docs").join(
        copies.alias("copies").hint("shuffle_hash"), F.col("docs.doc_id").eqNullSafe(F.col("copies.doc_id"))
    )
    # A row is taken three times at most, since targets stop at twice a source's size.
    return joined.select(F.inline(F.array_repeat(F.struct("docs.*"), F.col("copies.copies"))))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from every document."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return mix(docs).drop("copies")
