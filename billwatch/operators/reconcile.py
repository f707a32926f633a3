"""Reconciling service lines against incentive lines.

Two checks find possibly missed incentives.  The invoice check keeps service
lines whose invoice has no incentive line and whose patient was above 65 or
below 16 on the billing date.  The day-count check keeps service lines of
patients at least 66 or below 16 on the service date whose patient-day count
of such lines equals no patient-day count of incentive lines.  The two age
rules differ on purpose and are separate parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billwatch import rules
from billwatch.functions import age_at_least_or_below, age_outside
from billwatch.operators.birthdates import with_age, with_birth_dates
from billwatch.operators.lines import (
    incentive_lines,
    service_lines,
    services_without_incentive,
)
from billwatch.operators.typed import LINE_COLUMNS

PATIENT_DAY = ("file_no", "txn_date")

COUNT_COLUMNS = ("file_no", "patient", "invoice_no", "item", "txn_date", "birth_date", "num_billings")


def keys_known(lines: DataFrame) -> Column:
    """Whether a line's patient-day is known; a file number may be paired with its site."""
    paired = isinstance(lines.schema["file_no"].dataType, StructType)
    return F.col("file_no.number" if paired else "file_no").isNotNull() & F.col("txn_date").isNotNull()


def with_day_count(df: DataFrame, name: str = "num_billings") -> DataFrame:
    """Add the number of ``df``'s rows on each row's patient-day; null when a key is null.

    The count is a map-side combined aggregate joined back on the
    patient-day, not a window: a window would hold a busy patient-day (the
    walk-in placeholder's, say) in one task, while the join lets adaptive
    execution split a skewed key.  The count side has one row per
    patient-day, so the join never multiplies rows.
    """
    counts = (
        df.filter(keys_known(df))
        .groupBy(*PATIENT_DAY)
        .agg(F.count(F.lit(1)).alias(name))
        .select(*[F.col(k).alias(f"_d_{k}") for k in PATIENT_DAY], name)
    )
    cond = [df[k] == counts[f"_d_{k}"] for k in PATIENT_DAY]
    return df.join(counts, cond, "left").drop(*[f"_d_{k}" for k in PATIENT_DAY])


def _matched_invoice_lines(
    typed: DataFrame, births: DataFrame, services: DataFrame | None = None
) -> DataFrame:
    """Service lines without an invoice incentive, with birth date and age on the billing date."""
    return with_age(
        with_birth_dates(services_without_incentive(typed, services=services), births), "txn_date"
    )


def invoice_candidates(
    typed: DataFrame,
    births: DataFrame,
    below: float = rules.CHILD_BELOW,
    above: float = rules.SENIOR_ABOVE,
    services: DataFrame | None = None,
) -> DataFrame:
    """Service lines on invoices without an incentive, aged above ``above`` or below ``below``.

    ``services`` limits them to some of the service lines.
    """
    return _matched_invoice_lines(typed, births, services).filter(
        age_outside("age_years", below, above)
    )


def not_age_eligible(
    typed: DataFrame,
    births: DataFrame,
    below: float = rules.CHILD_BELOW,
    above: float = rules.SENIOR_ABOVE,
) -> DataFrame:
    """The complement of :func:`invoice_candidates`, unknown ages included."""
    return _matched_invoice_lines(typed, births).filter(
        ~age_outside("age_years", below, above)
    )


def _eligible_services(
    typed: DataFrame,
    births: DataFrame,
    below: float = rules.CHILD_BELOW,
    at_least: float = rules.SENIOR_FROM,
) -> DataFrame:
    """Service lines with each birth date that makes the patient eligible on the service date."""
    return with_age(with_birth_dates(service_lines(typed), births), "service_date", "_age").filter(
        age_at_least_or_below("_age", below, at_least)
    )


def eligible_service_counts(
    typed: DataFrame,
    births: DataFrame,
    below: float = rules.CHILD_BELOW,
    at_least: float = rules.SENIOR_FROM,
) -> DataFrame:
    """Service lines aged below ``below`` or at least ``at_least`` on the service date.

    ``num_billings`` counts the kept rows of the same patient-day, rows that
    the birth-date match repeats counted each time.
    """
    return (
        _eligible_services(typed, births, below, at_least)
        .transform(with_day_count)
        .select(*COUNT_COLUMNS)
    )


def incentive_counts(typed: DataFrame) -> DataFrame:
    """Incentive lines with the number of incentive lines of their patient-day."""
    return (
        incentive_lines(typed)
        .transform(with_day_count)
        .select(*LINE_COLUMNS, "num_billings")
    )


def _open_days(eligible: DataFrame, incentives: DataFrame) -> DataFrame:
    """Patient-days whose eligible services no incentive count equals, with their number.

    Both kinds of line are counted in one map-side combined aggregate.  Where the
    patient or the date is unknown the number is null, and any incentive line equals it.
    """
    both = eligible.select(*PATIENT_DAY, F.lit(True).alias("_service")).unionByName(
        incentives.select(*PATIENT_DAY, F.lit(False).alias("_service"))
    )
    days = both.groupBy(*PATIENT_DAY).agg(
        F.count_if("_service").alias("num_billings"), F.count_if(~F.col("_service")).alias("_incentives")
    )
    known = keys_known(days)
    return days.filter("num_billings > 0").filter(
        F.when(known, F.col("num_billings") != F.col("_incentives")).otherwise(F.col("_incentives") == 0)
    ).select(
        *[F.col(k).alias(f"_d_{k}") for k in PATIENT_DAY],
        F.when(known, F.col("num_billings")).alias("num_billings"),
    )


def day_count_mismatches(typed: DataFrame, births: DataFrame) -> DataFrame:
    """Eligible service lines whose patient-day count no incentive count equals."""
    eligible = _eligible_services(typed, births)
    days = _open_days(eligible, incentive_lines(typed))
    cond = [eligible[k].eqNullSafe(days[f"_d_{k}"]) for k in PATIENT_DAY]
    return eligible.join(days, cond).select(*COUNT_COLUMNS)
