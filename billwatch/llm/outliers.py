"""Quality rules: documents whose statistics lie far from those of their peers.

Every text gives a vector of transformed statistics.  For each language and
source, the minimum covariance determinant estimate finds the centre and spread
of the most concentrated three quarters of the documents, so junk does not shape
what counts as normal; a document far from it by Mahalanobis distance goes.

The estimate starts from medians and quartile ranges and is refined by
concentration steps.  A step sums counts, vectors and products by distance band
in the tasks that hold the rows, and only those sums, one row per band, meet in
the task that picks the closest bands and inverts the covariance matrix.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.common import WORD, per_text, stage, text_or_empty

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
FEATURES = ("length", "word_length", "symbols", "dup_lines", "repeats")
# Spread below which a difference in a feature means nothing; keeps the matrix
# regular where most documents share one value.  Each lets its statistic alone reach
# the limit below: words of 35 characters on average do, or two fifths repeated.
FLOORS = (0.5, 0.2, 0.03, 0.1, 0.07)
# Share of documents that shape the estimate, concentration steps, and the
# documents a group needs; smaller groups are judged by all of their language, and
# by all documents if those are too few as well.
CORE, STEPS, LEAST = 0.75, 5, 100
# Squared distance beyond which a document goes.  It lies far above the values
# that normally distributed statistics reach, since ordinary texts have long tails.
FARTHEST = 80.0
# The cohort of all documents.
EVERYONE = ""


def counter() -> Callable[[str], dict]:
    """A function from a text to its counts."""
    words_of, symbols = re.compile(WORD).findall, "#*$%&|<>"

    def count(text: str) -> dict:
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated, covered = 0, 0
        if len(seen) < len(windows):
            for i, window in enumerate(windows):
                if seen[window] > 1:
                    repeated += i + 3 - max(i, covered)
                    covered = i + 3
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        return {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, symbols)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated,
            "n_lines": len(lines),
        }

    return count


def features() -> list[Column]:
    """The transformed statistics, in the order of FEATURES."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / words),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def distance(model: str = "model") -> Column:
    """Squared Mahalanobis distance of ``x`` from a model's centre."""
    p = len(FEATURES)
    off = [F.col("x")[i] - F.col(f"{model}.centre")[i] for i in range(p)]
    return sum(
        (off[i] * off[j] * F.col(f"{model}.inverse")[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)),
        F.lit(0.0),
    )


def concentrate(bands: pd.DataFrame) -> pd.DataFrame:
    """A cohort's next model from the sums of its distance bands."""
    p = len(FEATURES)
    bands = bands.sort_values("band")
    before = bands["n"].cumsum() - bands["n"]
    core = bands[before < CORE * bands["n"].sum()]
    n = core["n"].sum()
    centre = np.stack(core["sums"]).sum(axis=0) / n
    products = np.stack(core["products"]).sum(axis=0).reshape(p, p) / n
    # The core is tighter than the whole; the factor makes the spread that of
    # all documents if these are normally distributed.
    spread = (products - np.outer(centre, centre)) * 1.6 + np.diag(np.square(FLOORS))
    inverse = np.linalg.inv(spread)
    return pd.DataFrame({"cohort": bands["cohort"].iloc[:1], "centre": [centre], "inverse": [inverse.ravel()]})


def fit(rows: DataFrame) -> DataFrame:
    """(cohort, centre, inverse) for rows (cohort, x): the robust estimate of every
    cohort with enough rows."""
    p = len(FEATURES)
    parts = [F.percentile_approx(F.col("x")[i], F.array(*map(F.lit, (0.25, 0.5, 0.75))), F.lit(1000)) for i in range(p)]
    quartiles = (
        rows.groupBy("cohort")
        .agg(F.count("*").alias("n"), *(q.alias(f"q{i}") for i, q in enumerate(parts)))
        .filter(F.col("n") >= LEAST)
    )
    scale = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, 2) + FLOORS[i] ** 2 for i in range(p)]
    model = quartiles.select(
        "cohort",
        F.array(*(F.col(f"q{i}")[1] for i in range(p))).alias("centre"),
        F.array(*(1 / scale[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p))).alias("inverse"),
    )
    # Bands a sixteenth of a doubling wide, below and above a distance of 1.
    band = F.floor(F.log2(distance() + 1e-3) * 16).cast("int")
    sums = F.array(*(F.sum(F.col("x")[i]) for i in range(p)))
    products = {(i, j): F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(p) for j in range(i, p)}
    square = F.array(*(products[min(i, j), max(i, j)] for i in range(p) for j in range(p)))
    for _ in range(STEPS):
        model = stage(model, "outlier-model")
        bands = (
            rows.join(model.alias("model"), "cohort")
            .groupBy("cohort", band.alias("band"))
            .agg(F.count("*").alias("n"), sums.alias("sums"), square.alias("products"))
        )
        model = bands.groupBy("cohort").applyInPandas(
            concentrate, "cohort string, centre array<double>, inverse array<double>"
        )
    return stage(model, "outlier-model")


def outliers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, str] = ("lang", "source"),
) -> DataFrame:
    """One row per row of ``docs``: its id, the counts, ``base_failed``, ``kept``
    and ``distance``.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated three-word windows; these do not shape the estimates and
    are not kept.  Null texts count as empty, null languages and sources as
    values of their own.  Where there are too few documents in all, the distance
    is null and the documents stay.  Repeated rows stay, an empty table gives an
    empty result, and other columns are ignored.
    """
    of_text = per_text(
        counter,
        "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">",
        pa.struct([(c, pa.int64()) for c in COUNTS]),
    )
    group = [F.coalesce(F.to_json(F.struct(F.col(c).alias("v"))), F.lit("{}")) for c in group_cols]
    counted = docs.select(
        F.col(id_col).alias("id"),
        group[0].alias("first"),
        F.concat(*group).alias("both"),
        of_text(text_or_empty(text_col)).alias("counts"),
    ).select("id", "first", "both", "counts.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stage(
        counted.withColumn("base_failed", failed).withColumn("x", F.array(*features())), "text-statistics"
    )
    cohorts = F.explode(F.array("both", "first", F.lit(EVERYONE))).alias("cohort")
    model = fit(rows.filter("NOT base_failed").select(cohorts, "x")).select("cohort", F.struct("centre", "inverse").alias("model"))
    everyone = model.filter(F.col("cohort") == EVERYONE).select("model.*").first()
    last = F.struct(*(F.array(*map(F.lit, v)).alias(c) for c, v in everyone.asDict().items())) if everyone else F.lit(None)
    own, wider = (model.select(F.col("cohort").alias(c), F.col("model").alias(f"{c}_model")) for c in ("both", "first"))
    return (
        rows.join(own, "both", "left")
        .join(wider, "first", "left")
        .withColumn("model", F.coalesce("both_model", "first_model", last))
        .withColumn("distance", distance())
        .select(
            F.col("id").alias(id_col),
            *COUNTS,
            "base_failed",
            (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"),
            "distance",
        )
    )


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return outliers(docs).drop("n_lines")
