"""Monthly and per-item measures of how well incentives are captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwatch import rules
from billwatch.functions import age_between, age_outside, age_years, is_incentive, is_service
from billwatch.functions import parse_date_lenient
from billwatch.operators.birthdates import month_of, parsed_birth_dates, with_age, with_birth_dates
from billwatch.operators.lines import service_lines, services_without_incentive
from billwatch.operators.typed import LINE_COLUMNS

DAY = ("file_no", "txn_date")
# Size of a patient sketch as a power of two; 12 bits estimate within about 2%.
SKETCH_BITS = 12
# Exports further apart belong to different bursts.
SESSION_GAP = "3 days"


def patient_day_reconciliation(typed: DataFrame) -> DataFrame:
    """Per patient-day: service lines, incentive lines, distinct invoices and their gap."""
    return (
        typed.filter(F.col("file_no").isNotNull())
        .groupBy(*DAY)
        .agg(
            F.count(F.when(is_service("item"), 1)).alias("service_lines"),
            F.count(F.when(is_incentive("item"), 1)).alias("incentive_lines"),
            F.countDistinct("invoice_no").alias("invoices"),
        )
        .withColumn("gap", F.col("service_lines") - F.col("incentive_lines"))
    )


def _eligible_days(typed: DataFrame, births: DataFrame, *by: str) -> DataFrame:
    """Patient-days with a service line and some birth date giving an age above 65 or below 16.

    ``by`` names columns of both tables whose values are looked at each on its own.
    """
    days = typed.filter(F.col("file_no").isNotNull() & is_service("item")).select(*by, *DAY).distinct()
    return (
        days.join(births.filter(F.col("birth_date").isNotNull()), [*by, "file_no"])
        .filter(age_outside(age_years("txn_date", "birth_date")))
        .select(*by, *DAY)
        .distinct()
    )


def _incentive_days(typed: DataFrame, *by: str) -> DataFrame:
    return (
        typed.filter(is_incentive("item") & F.col("file_no").isNotNull())
        .select(*by, *DAY)
        .distinct()
        .withColumn("_billed", F.lit(True))
    )


def monthly_incentive_capture(typed: DataFrame, births: DataFrame, *by: str) -> DataFrame:
    """Per billing month: eligible patient-days, those carrying an incentive, and the share.

    ``by`` names columns of both tables, such as a site, to measure each value on its own.
    """
    days = _eligible_days(typed, births, *by).join(_incentive_days(typed, *by), [*by, *DAY], "left")
    return (
        days.groupBy(*by, month_of("txn_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("eligible_days"),
            F.count("_billed").alias("days_with_incentive"),
        )
        .withColumn("capture_rate", F.col("days_with_incentive") / F.col("eligible_days"))
    )


def incentive_capture_by_doctor(typed: DataFrame, births: DataFrame) -> DataFrame:
    """Per doctor and billing month: eligible patient-days served, and those with an incentive."""
    served = (
        typed.filter(F.col("file_no").isNotNull() & is_service("item"))
        .select(*DAY, "doc")
        .distinct()
    )
    days = (
        served.join(_eligible_days(typed, births), list(DAY), "left_semi")
        .join(_incentive_days(typed), list(DAY), "left")
    )
    return (
        days.groupBy("doc", month_of("txn_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("eligible_days"),
            F.count("_billed").alias("days_with_incentive"),
        )
        .withColumn("capture_rate", F.col("days_with_incentive") / F.col("eligible_days"))
    )


def services_without_incentive_by_item(typed: DataFrame) -> DataFrame:
    """Per service item: lines, lines on invoices without any incentive, and the share."""
    total = typed.filter(is_service("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("service_lines")
    )
    missing = services_without_incentive(typed).groupBy("item").agg(
        F.count(F.lit(1)).alias("without_incentive")
    )
    return (
        total.join(missing, total["item"].eqNullSafe(missing["item"]), "left")
        .select(
            total["item"],
            "service_lines",
            F.coalesce("without_incentive", F.lit(0)).cast("bigint").alias("without_incentive"),
        )
        .withColumn("share", F.col("without_incentive") / F.col("service_lines"))
    )


def age_band_profile(typed: DataFrame, births: DataFrame) -> DataFrame:
    """Patient-days with services per billing month and age band; disagreeing dates give 'conflict'."""
    days = typed.filter(F.col("file_no").isNotNull() & is_service("item")).select(*DAY).distinct()
    age = age_years("txn_date", "birth_date")
    band = (
        F.when(age < rules.CHILD_BELOW, "under_16")
        .when(age_between(age), "16_to_65")
        .when(age > rules.SENIOR_ABOVE, "over_65")
    )
    banded = (
        days.join(parsed_birth_dates(births), "file_no", "left")
        .withColumn("_band", band)
        .groupBy(*DAY)
        .agg(F.min("_band").alias("_lo"), F.max("_band").alias("_hi"))
        .withColumn(
            "band",
            F.when(F.col("_lo").isNull(), "unknown")
            .when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
            .otherwise("conflict"),
        )
    )
    return banded.groupBy(month_of("txn_date").alias("month"), "band").agg(
        F.count(F.lit(1)).alias("patient_days")
    )


def top_service_items(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` non-null service items with most lines, ranked, ties by item text."""
    counts = (
        raw.filter(F.col("item").isNotNull() & (F.col("item") != rules.INCENTIVE_ITEM))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    order = [F.col("lines").desc(), F.col("item").asc()]
    return (
        counts.orderBy(*order)
        .limit(n)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank_no", "item", "lines")
    )


def approx_patients_by_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients billed per month, with HyperLogLog++ at relative error ``rsd``."""
    return (
        raw.filter(F.col("file_no").isNotNull())
        .groupBy(month_of(parse_date_lenient("txn_date")).alias("month"))
        .agg(F.approx_count_distinct("file_no", rsd).alias("patients"))
    )


def approx_export_lag_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of days from billing to export per month."""
    txn = parse_date_lenient("txn_date")
    lag = F.datediff(F.to_date("exported_at"), txn)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        raw.groupBy(month_of(txn).alias("month"))
        .agg(q.alias("_q"))
        .select(
            "month",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def threshold_gap_lines(typed: DataFrame, births: DataFrame) -> DataFrame:
    """Service lines of patients aged between 65 and 66 on the service date."""
    rows = with_age(with_birth_dates(service_lines(typed), births), "service_date").filter(
        (F.col("age_years") > rules.SENIOR_ABOVE) & (F.col("age_years") < rules.SENIOR_FROM)
    )
    billed = _incentive_days(typed).withColumnRenamed("_billed", "has_incentive")
    return rows.join(billed, list(DAY), "left").select(
        *LINE_COLUMNS,
        "birth_date",
        "age_years",
        F.coalesce("has_incentive", F.lit(False)).alias("has_incentive"),
    )


# The levels of the capture totals, from single items to everything.
ROLLUP = ("site", "doc", "item", "month")


def capture_rollup(typed: DataFrame) -> DataFrame:
    """Lines, amount and incentive lines per site, doctor, item and month, with all subtotals.

    ``level`` is the number of columns that a row is broken down by.  A column beyond it is
    null because the row is a subtotal; up to it, null is a value of its own.
    """
    lines = typed.select(
        F.substring_index("source_file", "/", 1).alias("site"), "doc", "item", month_of("txn_date").alias("month"), "amount"
    )
    # Exact counts first, so that each line is not repeated for every level.
    counts = lines.groupBy(*ROLLUP).agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    totals = counts.withColumn("_item", F.col("item")).rollup(*ROLLUP).agg(
        F.bit_count(F.grouping_id()).alias("_totalled"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(is_incentive("_item"), F.col("lines")).otherwise(0)).alias("incentive_lines"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )
    level = (F.lit(len(ROLLUP)) - F.col("_totalled")).cast("int").alias("level")
    return totals.select(level, *ROLLUP, "lines", "incentive_lines", "amount")


def patient_sketches(typed: DataFrame) -> DataFrame:
    """A sketch of the distinct patients billed per site and month, to store and combine."""
    known = typed.filter(F.col("file_no").isNotNull())
    site = F.substring_index("source_file", "/", 1).alias("site")
    # Every site numbers its own patients.
    patient = F.xxhash64("site", "file_no")
    months = known.select(site, month_of("txn_date").alias("month"), "file_no")
    return months.groupBy("site", "month").agg(F.hll_sketch_agg(patient, SKETCH_BITS).alias("patients"))


def patients_from_sketches(sketches: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct patients per ``by``, over any choice of stored sketches."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"))


def export_sessions(billing: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Bursts of billing exports per site: exports follow each other within ``gap``.

    ``started`` and ``ended`` are the first and last export of a burst.
    """
    files = billing.groupBy("source_file", "exported_at").agg(F.count("*").alias("lines"))
    site = F.substring_index("source_file", "/", 1).alias("site")
    return (
        files.groupBy(site, F.session_window("exported_at", gap).alias("burst"))
        .agg(
            F.min("exported_at").alias("started"),
            F.max("exported_at").alias("ended"),
            F.countDistinct("source_file").alias("files"),
            F.sum("lines").alias("lines"),
        )
        .drop("burst")
    )
