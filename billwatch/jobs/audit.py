"""Jobs of the audit proper: typing, splitting, matching and the worklist."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from billwatch.operators import lines as L
from billwatch.operators import reconcile as R
from billwatch.operators.birthdates import patient_birth_dates as _birth_dates
from billwatch.operators.typed import typed_attendance as _typed_attendance
from billwatch.operators.typed import typed_billing_lines as _typed_lines
from billwatch.operators.typed import typed_registry as _typed_registry
from billwatch.plans import worklist as W
from billwatch.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _typed_lines(read_table(spark, folder, "billing_lines"))


def _births(spark: SparkSession, folder: str) -> DataFrame:
    return _birth_dates(read_table(spark, folder, "attendance"))


def typed_billing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Billing lines with invoice numbers, dates and money converted."""
    return _lines(spark, folder)


def typed_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance with parsed dates, birth date text kept."""
    return _typed_attendance(read_table(spark, folder, "attendance"))


def typed_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Card-report rows with numeric file and card numbers."""
    return _typed_registry(read_table(spark, folder, "registry"))


def service_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines whose item is not the incentive item."""
    return L.service_lines(_lines(spark, folder))


def incentive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of the incentive item."""
    return L.incentive_lines(_lines(spark, folder))


def patient_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per patient and raw billing date text."""
    return L.patient_day_counts(read_table(spark, folder, "billing_lines"))


def patient_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct birth date texts per patient with their parsed dates."""
    return _births(spark, folder)


def invoice_match_status(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines paired with their invoice's incentive lines, labelled."""
    return L.invoice_match_status(_lines(spark, folder))


def services_without_incentive(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines on invoices without an incentive line."""
    return L.services_without_incentive(_lines(spark, folder))


def orphan_incentives(spark: SparkSession, folder: str) -> DataFrame:
    """Incentive lines on invoices without a service line."""
    return L.orphan_incentives(_lines(spark, folder))


def invoice_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Age-eligible service lines on invoices without an incentive line."""
    return R.invoice_candidates(_lines(spark, folder), _births(spark, folder))


def not_age_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines on invoices without an incentive that fail the age test."""
    return R.not_age_eligible(_lines(spark, folder), _births(spark, folder))


def eligible_service_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible service lines with their patient-day count."""
    return R.eligible_service_counts(_lines(spark, folder), _births(spark, folder))


def incentive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incentive lines with their patient-day count."""
    return R.incentive_counts(_lines(spark, folder))


def day_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible service lines whose patient-day count no incentive count equals."""
    return R.day_count_mismatches(_lines(spark, folder), _births(spark, folder))


def counted_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The worklist with equal rows counted, for the jobs that go on from it."""
    return W.counted_worklist(
        _lines(spark, folder),
        read_table(spark, folder, "attendance"),
        read_table(spark, folder, "exclusion_codes"),
    )


def missed_incentive_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The worklist of possibly missed incentive billings."""
    return W.repeated(counted_worklist(spark, folder))


def worklist_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The worklist reduced to one row per invoice and item."""
    return W.worklist_deduplicated(counted_worklist(spark, folder))


def worklist_rows_without_details(spark: SparkSession, folder: str) -> DataFrame:
    """Worklist rows whose billing details are empty."""
    return W.worklist_rows_without_details(
        _lines(spark, folder),
        read_table(spark, folder, "attendance"),
        read_table(spark, folder, "exclusion_codes"),
    )


def top_worklist_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty files with the most worklist rows."""
    return W.top_worklist_patients(counted_worklist(spark, folder))


def monthly_audit_slice(
    spark: SparkSession, folder: str, month: dt.date = dt.date(2024, 7, 1)
) -> DataFrame:
    """The worklist of one billing month's lines."""
    return W.monthly_audit_slice(
        read_table(spark, folder, "billing_lines"),
        read_table(spark, folder, "attendance"),
        read_table(spark, folder, "exclusion_codes"),
        month,
    )


def worklist_changes(
    spark: SparkSession,
    folder: str,
    cutoff: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """Worklist rows added or resolved by exports after ``cutoff``."""
    return W.worklist_changes(
        read_table(spark, folder, "billing_lines"),
        read_table(spark, folder, "attendance"),
        read_table(spark, folder, "exclusion_codes"),
        cutoff,
    )
