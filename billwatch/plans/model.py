"""A learned score for how likely an eligible service line went without its incentive.

Every eligible service line is a training example: its label says whether
its invoice carries no incentive line.  Patients under 16 or over 65 are
eligible by age, the others by a health care card.  The features are what the
exports record about the line: site, doctor, staff, fee and payer type,
service item, weekday, billing lag in days and why the patient is eligible.
A logistic regression from Spark ML learns the label from the earlier lines
and is measured on the latest fifth of them, which the fit never saw.  Every
eligible line is then scored with the probability that its incentive was omitted.

Categories are hashed into a fixed number of features, so no list of doctors
or items is ever collected; the optimiser aggregates gradients across partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch import rules
from billwatch.functions import age_outside, age_years, is_service
from billwatch.operators.birthdates import parsed_birth_dates
from billwatch.operators.lines import incentive_lines, invoice_keys
from billwatch.plans.cohort import card_holders
from billwatch.session import shared_dir

CATEGORIES = ("site", "doc", "staff", "fee_type", "payer_type", "item", "weekday", "eligible_as")
NUMBERS = ("lag_days",)

# Hashed features: a few times the doctors, staff and items that clinics have.
FEATURES = 1 << 16

# The share of eligible lines, by billing date, that the fit learns from.
LEARN_SHARE = 0.8

# The category value of a field the export left empty.
MISSING = "(none)"


def _category(c: F.Column) -> F.Column:
    """Trimmed text as a category; null or blank text is its own category."""
    t = F.trim(c)
    return F.when(t.isNull() | (t == ""), F.lit(MISSING)).otherwise(t)


def eligible_lines(typed: DataFrame, births: DataFrame, registry: DataFrame) -> DataFrame:
    """Service lines on patient-days where age or a health care card makes the patient eligible.

    Each line appears once, with the youngest eligible age, however many birth
    dates its patient has.
    """
    lines = typed.filter(is_service("item") & F.col("file_no").isNotNull())
    holders = card_holders(registry).withColumn("_card", F.lit(True))
    ages = (
        lines.select("file_no", "txn_date")
        .distinct()
        .join(parsed_birth_dates(births), "file_no")
        .withColumn("age", age_years("txn_date", "birth_date"))
        .join(holders, "file_no", "left")
        .filter(age_outside("age") | (F.col("_card") & F.col("age").isNotNull()))
        .groupBy("file_no", "txn_date")
        .agg(F.min("age").alias("age"))
    )
    return lines.join(ages, ["file_no", "txn_date"])


def examples(typed: DataFrame, births: DataFrame, registry: DataFrame) -> DataFrame:
    """Eligible lines with their features and label (1: invoice without an incentive)."""
    billed = invoice_keys(incentive_lines(typed)).withColumn("_billed", F.lit(True))
    lines = eligible_lines(typed, births, registry).join(billed, "invoice_no", "left")
    return lines.select(
        "file_no",
        "patient",
        "invoice_no",
        "item",
        "txn_date",
        "service_date",
        _category(F.regexp_extract("source_file", r"^([^/]+)/", 1)).alias("site"),
        _category(F.col("doc")).alias("doc"),
        _category(F.col("staff")).alias("staff"),
        _category(F.lower(F.col("fee_type"))).alias("fee_type"),
        _category(F.col("payer_type")).alias("payer_type"),
        F.date_format("txn_date", "E").alias("weekday"),
        F.when(F.col("age") < rules.CHILD_BELOW, "child")
        .when(F.col("age") > rules.SENIOR_ABOVE, "senior")
        .otherwise("card holder")
        .alias("eligible_as"),
        F.coalesce(F.datediff("txn_date", "service_date"), F.lit(0)).cast("double").alias("lag_days"),
        F.col("_billed").isNull().cast("double").alias("label"),
    ).withColumn("item", _category(F.col("item")))


def omission_pipeline() -> Pipeline:
    hashed = FeatureHasher(
        inputCols=[*CATEGORIES, *NUMBERS], outputCol="features", numFeatures=FEATURES
    )
    fit = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[hashed, fit])


def last_learning_date(data: DataFrame, share: float = LEARN_SHARE) -> dt.date | None:
    """The billing date up to which ``share`` of the lines were billed; None without lines."""
    day = F.percentile_approx(F.unix_date("txn_date"), share)
    return data.select(F.date_from_unix_date(day).alias("day")).first()["day"]


def incentive_omission_scores(
    typed: DataFrame, births: DataFrame, registry: DataFrame, learn_until: dt.date | None = None
) -> DataFrame:
    """Every eligible line with its omission score.

    Lines billed after ``learn_until`` (by default the date that leaves a fifth
    of them) are ``held_out`` of the fit; ``held_out_auc`` is the area under the
    ROC curve over them, null when none was held out.  Without eligible lines
    the result is empty.
    """
    shared_dir(typed.sparkSession)
    # The fit, its measure and the scores all read the examples.
    data = examples(typed, births, registry).checkpoint()
    until = learn_until or last_learning_date(data)
    data = data.withColumn("held_out", F.col("txn_date") > F.lit(until).cast("date"))
    score, auc = F.lit(None).cast("double"), None
    if until is not None:
        data = omission_pipeline().fit(data.filter(~F.col("held_out"))).transform(data)
        score = vector_to_array("probability")[1]
        held_out = data.filter("held_out")
        if not held_out.isEmpty():
            auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held_out)
    return data.select(
        "file_no",
        "patient",
        "invoice_no",
        "item",
        "txn_date",
        "service_date",
        "site",
        "doc",
        "eligible_as",
        F.col("label").cast("boolean").alias("invoice_without_incentive"),
        "held_out",
        score.alias("omission_score"),
        F.lit(auc).cast("double").alias("held_out_auc"),
    )
