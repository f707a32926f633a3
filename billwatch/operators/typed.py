"""Typed views of the raw exports.

The raw tables keep the export's own text.  These functions convert it once,
with the audit's rules, and keep every input row (repeats included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch.functions import (
    parse_date_lenient,
    parse_date_strict,
    to_id,
    to_money,
)

# The typed billing line columns, in table order.
LINE_COLUMNS = (
    "file_no",
    "patient",
    "invoice_no",
    "item",
    "txn_date",
    "service_date",
    "payer_type",
    "doc",
    "staff",
    "txn_type",
    "txn_status",
    "amount",
    "fee_type",
    "analysis_group",
)


def typed_billing_lines(raw: DataFrame, keep_source: bool = True) -> DataFrame:
    """Billing lines with invoice numbers, dates and money converted.

    ``invoice_no`` becomes a number (-1 when it is not one), both dates become
    calendar dates and fail the job on bad text, and ``amount`` becomes
    ``decimal(12,2)``.  Every other column passes through untouched.
    """
    cols = [
        F.col("file_no"),
        F.col("patient"),
        to_id("invoice_no").alias("invoice_no"),
        F.col("item"),
        parse_date_strict("txn_date", "txn_date").alias("txn_date"),
        parse_date_strict("service_date", "service_date").alias("service_date"),
        F.col("payer_type"),
        F.col("doc"),
        F.col("staff"),
        F.col("txn_type"),
        F.col("txn_status"),
        to_money("amount").alias("amount"),
        F.col("fee_type"),
        F.col("analysis_group"),
    ]
    if keep_source:
        cols += [F.col("source_file"), F.col("exported_at")]
    return raw.select(*cols)


def audit_lines(raw: DataFrame) -> DataFrame:
    """Typed billing lines with only the fourteen columns the audit compares."""
    return typed_billing_lines(raw, keep_source=False)


def typed_attendance(raw: DataFrame) -> DataFrame:
    """Attendance with birth and appointment dates parsed leniently.

    The birth date text is kept beside its parsed value, since patients'
    birth dates are typed by hand and often fail to parse.
    """
    return raw.select(
        F.col("file_no"),
        F.col("birth_date").alias("birth_date_text"),
        parse_date_lenient("birth_date").alias("birth_date"),
        parse_date_lenient("attend_date").alias("attend_date"),
        F.col("doc"),
        F.col("appt_status"),
        F.col("source_file"),
        F.col("exported_at"),
    )


def typed_registry(raw: DataFrame) -> DataFrame:
    """Card-report rows with numeric file and card numbers (-1 when not numeric)."""
    return raw.select(
        to_id("file_number").alias("file_no"),
        F.col("surname"),
        F.col("given_name"),
        to_id("health_care_card").alias("card_no"),
        F.col("age").cast("double").alias("age"),
        F.col("source_file"),
        F.col("exported_at"),
    )
