"""Checks of export quality: values that fail conversion, repeats, lateness.

These jobs explain where the audit's silent rules bite: invoices that merge
into -1, patients without a usable birth date, lines billed days after the
service, rows exported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch import rules
from billwatch.functions import is_incentive, is_service, parse_date_lenient, to_id
from billwatch.operators.birthdates import parsed_birth_dates
from billwatch.operators.typed import typed_billing_lines

RAW_LINE_COLUMNS = (
    "file_no", "patient", "invoice_no", "item", "txn_date", "service_date", "payer_type",
    "doc", "staff", "txn_type", "txn_status", "amount", "fee_type", "analysis_group",
)


def _not_decimal(c: str) -> F.Column:
    return F.btrim(c, F.lit(rules.WHITESPACE)).try_cast("decimal(38,18)").isNull()


def _days_exported_after(date_col: F.Column) -> F.Column:
    return F.datediff(F.to_date("exported_at"), date_col)


def conversion_failures(raw: DataFrame) -> DataFrame:
    """One row per (raw line, failed column), with the column's name as ``reason``."""
    checks = [
        ("file_no", F.col("file_no").isNull()),
        ("invoice_no", _not_decimal("invoice_no")),
        ("item", F.col("item").isNull()),
        ("service_date", parse_date_lenient("service_date").isNull()),
        ("amount", F.btrim("amount", F.lit(rules.WHITESPACE)).try_cast("decimal(12,2)").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in checks]), lambda x: x.isNotNull()
    )
    return raw.select(F.explode(reasons).alias("reason"), *raw.columns)


def passed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines failing no conversion, typed."""
    checks = (
        F.col("file_no").isNull()
        | _not_decimal("invoice_no")
        | F.col("item").isNull()
        | parse_date_lenient("service_date").isNull()
        | F.btrim("amount", F.lit(rules.WHITESPACE)).try_cast("decimal(12,2)").isNull()
    )
    return typed_billing_lines(raw.filter(~checks))


def invoice_number_parse(raw: DataFrame) -> DataFrame:
    """Each distinct raw invoice text with its converted number and line count."""
    return (
        raw.groupBy(F.col("invoice_no").alias("invoice_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("invoice_text", to_id("invoice_text").alias("invoice_no"), "lines")
    )


def bad_invoice_numbers(raw: DataFrame) -> DataFrame:
    """Raw invoice texts converting to -1, with the lines, patients and kinds they hold."""
    return (
        raw.filter(to_id("invoice_no") == -1)
        .groupBy(F.col("invoice_no").alias("invoice_text"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("file_no").alias("patients"),
            F.count(F.when(is_service("item"), 1)).alias("service_lines"),
            F.count(F.when(is_incentive("item"), 1)).alias("incentive_lines"),
        )
    )


def repeated_billing_lines(raw: DataFrame) -> DataFrame:
    """Groups of raw lines equal in all 14 business columns that occur more than once.

    Dealing the lines out once serves both the distinct exports and the groups.
    """
    return (
        raw.select(*RAW_LINE_COLUMNS, "source_file")
        .repartition("file_no", "invoice_no", "item", "txn_date")
        .groupBy(*RAW_LINE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("source_file").alias("exports"),
        )
        .filter(F.col("copies") > 1)
    )


def late_billed_lines(typed: DataFrame) -> DataFrame:
    """Typed lines billed after the day of their service."""
    days = F.datediff("txn_date", "service_date")
    return typed.filter(days > 0).select(
        "file_no", "invoice_no", "item", "txn_date", "service_date",
        days.cast("int").alias("days_late"), "source_file",
    )


def export_lateness(raw: DataFrame, late_days: int = rules.LATE_EXPORT_DAYS) -> DataFrame:
    """Per export file: rows, billing date range and rows exported over ``late_days`` late."""
    txn = parse_date_lenient("txn_date")
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("exported_at").alias("first_exported_at"),
        F.min(txn).alias("min_txn_date"),
        F.max(txn).alias("max_txn_date"),
        F.count(F.when(_days_exported_after(txn) > late_days, 1)).alias("late_rows"),
    )


def _row_digest(columns: list[str]) -> F.Column:
    """The SHA-256 of a row's values, each led by its length so that no two rows read alike."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def site_quality_summary(raw: DataFrame, late_days: int = rules.STREAM_LATE_DAYS) -> DataFrame:
    """Per clinic site: volume and counts of each kind of dirty line.

    Repeated rows are counted as rows minus distinct rows per site.  Rows are
    told apart by a digest of all their columns, so that no whole row is moved.
    """
    txn = parse_date_lenient("txn_date")
    site = F.substring_index("source_file", "/", 1)
    rows = raw.select(site.alias("site"), _row_digest(raw.columns).alias("_row")).distinct()
    distinct = rows.groupBy("site").agg(F.count(F.lit(1)).alias("_distinct"))
    main = raw.groupBy(site.alias("site")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_no").alias("patients"),
        F.count(F.when(_not_decimal("invoice_no"), 1)).alias("bad_invoices"),
        F.count(F.when(F.col("item").isNull(), 1)).alias("null_items"),
        F.count(F.when(_days_exported_after(txn) > late_days, 1)).alias("late_rows"),
    )
    return main.join(distinct, "site").select(
        "site", "lines", "patients", "bad_invoices", "null_items",
        (F.col("lines") - F.col("_distinct")).alias("repeated_rows"), "late_rows",
    )


def birth_date_conflicts(attendance: DataFrame) -> DataFrame:
    """Patients whose attendance rows hold more than one distinct birth date text."""
    texts = (
        attendance.filter(F.col("file_no").isNotNull() & F.col("birth_date").isNotNull())
        .select("file_no", "birth_date")
        .distinct()
        .withColumn("_parsed", parse_date_lenient("birth_date"))
    )
    return (
        texts.groupBy("file_no")
        .agg(
            F.count(F.lit(1)).alias("texts"),
            F.countDistinct("_parsed").alias("dates"),
            F.count(F.when(F.col("_parsed").isNull(), 1)).alias("invalid_texts"),
        )
        .filter(F.col("texts") > 1)
    )


def patients_without_birth_date(typed: DataFrame, births: DataFrame) -> DataFrame:
    """Billed patients with no attendance row giving a usable birth date."""
    usable = parsed_birth_dates(births).select("file_no").distinct().withColumn("_usable", F.lit(True))
    # Lines are counted before the join, and an outer join keeps it there: Spark would move
    # an anti join below the aggregate, where a busy patient's lines meet in one task.
    return (
        typed.filter(F.col("file_no").isNotNull())
        .groupBy("file_no")
        .agg(
            F.count(F.when(is_service("item"), 1)).alias("service_lines"),
            F.min("txn_date").alias("first_txn_date"),
            F.max("txn_date").alias("last_txn_date"),
        )
        .join(usable, "file_no", "left")
        .filter(F.col("_usable").isNull())
        .drop("_usable")
    )


def attendances_without_billing(attendance: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Attended appointments with no billing line for that patient and service day."""
    attended = attendance.filter(
        (F.lower(F.btrim("appt_status", F.lit(rules.WHITESPACE))) == "attended")
        & F.col("file_no").isNotNull()
    ).select("file_no", parse_date_lenient("attend_date").alias("attend_date"))
    billed = (
        raw_lines.select("file_no", parse_date_lenient("service_date").alias("attend_date"))
        .filter(F.col("file_no").isNotNull() & F.col("attend_date").isNotNull())
        .distinct()
    )
    return (
        attended.groupBy("file_no", "attend_date")
        .agg(F.count(F.lit(1)).alias("attendance_rows"))
        .join(billed, ["file_no", "attend_date"], "left_anti")
    )
