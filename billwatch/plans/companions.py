"""Items usually billed together, and patient-days that lack the usual companion."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch.session import shared_dir

# Share of all patient-days that must bill the items of a rule together, and share of
# those with the first items that must also bill the companion.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.5

DAY = ("file_no", "txn_date")


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct items of each patient-day."""
    known = lines.filter(F.col("file_no").isNotNull() & F.col("item").isNotNull())
    return known.groupBy(*DAY).agg(F.collect_set("item").alias("items"))


def companion_rules(days: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules from a set of ``items`` to a ``companion``, with the number of baskets that
    hold the items (``with_items``) and the companion as well (``with_both``)."""
    total = days.count()
    # The learner rounds its limit up; the exact one is applied to the counts.
    sets = FPGrowth(minSupport=min_support * (1 - 1e-9)).fit(days).freqItemsets.filter(F.col("freq") / total >= min_support)
    sets = sets.select(F.array_sort("items").alias("items"), "freq")
    pairs = sets.filter(F.size("items") > 1).select(F.col("items").alias("both"), F.col("freq").alias("with_both"), F.explode("items").alias("companion"))
    return (
        pairs.withColumn("items", F.array_remove("both", F.col("companion")))
        .join(sets.withColumnRenamed("freq", "with_items"), "items")
        .filter(F.col("with_both") / F.col("with_items") >= min_confidence)
        .select("items", "companion", "with_items", "with_both")
    )


def missing_companions(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Patient-days that hold the items of a rule but not its companion.

    A basket meets only the rules whose first item it holds, joined on that item.
    """
    held = days.select(*DAY, "items", F.explode("items").alias("one"))
    led = rules.select(
        F.get("items", F.lit(0)).alias("one"),
        F.col("items").alias("needed"),
        F.col("companion").alias("missing_item"),
        (F.col("with_both") / F.col("with_items")).alias("confidence"),
    )
    lacking = (F.size(F.array_except("needed", "items")) == 0) & ~F.array_contains("items", F.col("missing_item"))
    return held.join(led, "one").filter(lacking).groupBy(*DAY, "missing_item").agg(F.max("confidence").alias("confidence"))


def companion_items(lines: DataFrame, rules_path: str) -> DataFrame:
    """Missing companions by rules learned from ``lines``; the rules are written to ``rules_path``."""
    spark = lines.sparkSession
    shared_dir(spark)
    days = baskets(lines).checkpoint()
    companion_rules(days).write.parquet(rules_path)
    return missing_companions(days, spark.read.parquet(rules_path))
