"""Splitting billing lines and matching them by invoice.

A service line is any line whose item is not exactly the incentive code (a
null item included); an incentive line is one whose item is exactly that
code.  Matching by invoice compares the converted invoice numbers, so every
unparseable invoice (-1) matches every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch import rules
from billwatch.functions import is_incentive, is_service
from billwatch.operators.typed import LINE_COLUMNS


def service_lines(typed: DataFrame, code: str = rules.INCENTIVE_ITEM) -> DataFrame:
    """Every typed line whose item is not exactly ``code``; repeats kept."""
    return typed.filter(is_service("item", code)).select(*LINE_COLUMNS)


def incentive_lines(typed: DataFrame, code: str = rules.INCENTIVE_ITEM) -> DataFrame:
    """Every typed line whose item is exactly ``code``; repeats kept."""
    return typed.filter(is_incentive("item", code)).select(*LINE_COLUMNS)


def invoice_keys(lines: DataFrame) -> DataFrame:
    """The distinct invoice numbers of ``lines``.

    Reducing one side of an invoice match to its distinct keys first keeps
    the hot invoice -1 from fanning out: the aggregate combines map-side, so
    each key crosses the shuffle once per task rather than once per line.
    The keys go into a hash table, so that the lines they are matched with need no sorting.
    """
    return lines.select("invoice_no").distinct().hint("shuffle_hash")


def services_without_incentive(
    typed: DataFrame, code: str = rules.INCENTIVE_ITEM, services: DataFrame | None = None
) -> DataFrame:
    """Service lines, or those of them in ``services``, whose invoice number no incentive line carries."""
    return (
        (service_lines(typed, code) if services is None else services)
        .join(invoice_keys(incentive_lines(typed, code)), "invoice_no", "left_anti")
        .select(*LINE_COLUMNS)
    )


def orphan_incentives(typed: DataFrame, code: str = rules.INCENTIVE_ITEM) -> DataFrame:
    """Incentive lines whose invoice number no service line carries."""
    return (
        incentive_lines(typed, code)
        .join(invoice_keys(service_lines(typed, code)), "invoice_no", "left_anti")
        .select(*LINE_COLUMNS)
    )


def invoice_match_status(typed: DataFrame, code: str = rules.INCENTIVE_ITEM) -> DataFrame:
    """Each service line paired with every incentive line of its invoice.

    A paired row is labelled as billed; a service line without partner keeps
    one row labelled as missing.  The partners are the bare invoice numbers of the
    incentive lines, so a pair is made row by row in the join, also on the
    invoice that all unreadable numbers share, and adaptive execution can
    split that invoice over many tasks.
    """
    partners = incentive_lines(typed, code).select(F.col("invoice_no").alias("_partner"))
    # Hashed partners spare the wide service lines a sort.
    partners = partners.hint("shuffle_hash")
    services = service_lines(typed, code)
    status = F.when(F.col("_partner").isNull(), F.lit(rules.LABEL_MISSING)).otherwise(F.lit(rules.LABEL_BILLED))
    return services.join(partners, services["invoice_no"] == partners["_partner"], "left").select(
        *LINE_COLUMNS, status.alias("match_status")
    )


def patient_day_counts(raw: DataFrame) -> DataFrame:
    """Lines per patient and billing date text, all items, null patients left out."""
    return (
        raw.filter(F.col("file_no").isNotNull())
        .groupBy("file_no", "txn_date")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
