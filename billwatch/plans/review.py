"""Staff review of the worklist: carrying entries across runs and proposing billings.

Staff fill the report's three review columns (10990 Billed (Y/N), Processed
By (Initials), Notes).  The next run's worklist should keep those entries on
the rows they were made for.  Rows are matched across runs by the service
line they describe: file, invoice, item and service date.  Where several rows
share these, entries and rows are numbered in the same order and matched by
number too, so each entry lands on one row and none replaces another.  Entries
whose row has gone are returned on their own.

A row staff mark as not billed ('N') with their initials is a confirmed
miss; each confirmed service line becomes one proposed incentive line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwatch import rules
from billwatch.functions import is_incentive, parse_date_lenient, to_id
from billwatch.operators.ordering import first_per_group
from billwatch.plans.worklist import COPIES, REVIEW_COLUMNS, WORKLIST, with_copies

ROW_KEY = ("file", "invoice", "item", "service_date")
CONFIRMED_MISS = "N"
PROPOSED_STATUS = "Proposed"


# What tells rows of one key apart, compared as text since a report holds text.
DETAILS = ("date_of_birth", "document", "staff", "amount", "patient")


def numbered(rows: DataFrame, *last: Column) -> DataFrame:
    """``rows`` with ``_n``, their place among the rows of the same key."""
    order = [F.col(c).cast("string").asc_nulls_last() for c in DETAILS if c in rows.columns]
    return rows.withColumn("_n", F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*order, *last)))


def typed_entries(entries: DataFrame) -> DataFrame:
    """Collected review entries (``entry_id`` rises down the report), numbered."""
    typed = entries.select(
        F.col("file_no").alias("file"),
        to_id("invoice_no").alias("invoice"),
        "item",
        parse_date_lenient("service_date").alias("service_date"),
        *[F.btrim(F.col(c)).alias(c) for c in REVIEW_COLUMNS],
        F.col("entry_id").alias("line_no"),
    )
    return numbered(typed, F.col("line_no"))


def review_entries(report_text: DataFrame) -> DataFrame:
    """The rows of a report read back that staff filled in, with typed keys, numbered."""
    typed = report_text.select(
        F.col("file").try_cast("bigint").alias("file"),
        F.col("invoice").try_cast("bigint").alias("invoice"),
        "item",
        F.to_date("service_date", "yyyy-MM-dd").alias("service_date"),
        *DETAILS,
        *[F.btrim(F.col(c)).alias(c) for c in REVIEW_COLUMNS],
        "line_no",
    )
    filled = F.coalesce(*REVIEW_COLUMNS).isNotNull()
    # Rows left blank count too, so that an entry keeps its row's number.
    return numbered(typed, F.col("line_no")).filter(filled)


def _placed(worklist: DataFrame) -> DataFrame:
    """Worklist rows by ``_key``, with ``_last``: the place of a row's last copy in its key."""
    order = [F.col(c).cast("string").asc_nulls_last() for c in (*DETAILS, *WORKLIST)]
    # Equal keys hold equal values or nulls, so that one comparison serves all four.
    rows = with_copies(worklist).withColumn("_key", F.struct(*ROW_KEY))
    so_far = Window.partitionBy("_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_last", F.sum(COPIES).over(so_far))


def carry_reviews(entries: DataFrame, worklist: DataFrame, only_carried: bool = False) -> DataFrame:
    """The next worklist with numbered entries of an earlier report on matching rows.

    ``carried`` tells whether a row found an entry; with ``only_carried`` the others are
    left out.  Equal rows stay counted until each copy is given its entry or none.
    """
    made = entries.groupBy(F.struct(*ROW_KEY).alias("_key")).agg(
        F.collect_list(F.struct("_n", *REVIEW_COLUMNS)).alias("_made")
    )
    last = F.col("_last")
    own = F.filter(
        F.coalesce("_made", F.array()), lambda e: (e["_n"] <= last) & (e["_n"] > last - F.col(COPIES))
    )
    rows = _placed(worklist).join(made, "_key", "left").withColumn("_own", own)
    blank = F.array_repeat(F.lit(None), (F.col(COPIES) - F.size("_own")).cast("int"))
    given = F.col("_own") if only_carried else F.concat("_own", blank)
    each = rows.select(*WORKLIST, F.explode(given).alias("_entry"))
    hit = F.col("_entry").isNotNull()
    cols = [
        F.when(hit, F.col(f"_entry.{c}")).otherwise(F.col(c)).alias(c) if c in REVIEW_COLUMNS else c
        for c in WORKLIST
    ]
    return each.select(*cols, hit.alias("carried"))


def entries_without_row(entries: DataFrame, worklist: DataFrame) -> DataFrame:
    """Review entries that no row of the next worklist takes up."""
    rows = with_copies(worklist).groupBy(F.struct(*ROW_KEY).alias("_key")).agg(F.sum(COPIES).alias("_rows"))
    found = (F.struct(*[entries[c] for c in ROW_KEY]) == rows["_key"]) & (entries["_n"] <= rows["_rows"])
    return entries.join(rows, found, "left_anti").select(*ROW_KEY, *REVIEW_COLUMNS, "line_no")


def confirmed_misses(reviewed: DataFrame) -> DataFrame:
    """The rows or entries that staff marked as not billed, with their initials."""
    return reviewed.filter(
        F.col("billed_10990").isin(CONFIRMED_MISS, CONFIRMED_MISS.lower()) & F.col("processed_by").isNotNull()
    )


def incentive_tariff(typed: DataFrame) -> DataFrame:
    """Per fee type, the amount and reporting group most often billed for the incentive.

    Ties go to the larger amount, then the first group name.
    """
    counts = (
        typed.filter(is_incentive("item") & (F.col("amount") > 0))
        .groupBy("fee_type", "amount", "analysis_group")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return first_per_group(
        counts,
        ["fee_type"],
        [-F.col("_n"), -F.col("amount"), F.col("analysis_group")],
    ).select("fee_type", F.col("amount").alias("_amount"), F.col("analysis_group").alias("_group"))


def _confirmed_with_tariff(reviewed: DataFrame, typed: DataFrame) -> DataFrame:
    """Each confirmed service line once, with the tariff of its fee type.

    A worklist repeats a line for every spelling of the patient's birth date;
    lines equal in all else and in their place within a spelling are one line,
    while genuine repeats keep their own.
    """
    line = [*ROW_KEY, "patient", "account_payer_type", "document", "staff", "amount", "fee_type"]
    place = F.row_number().over(Window.partitionBy(*line, "date_of_birth").orderBy("processed_by"))
    confirmed = (
        confirmed_misses(reviewed)
        .withColumn("_place", place)
        .groupBy(*line, "_place")
        .agg(F.min("processed_by").alias("processed_by"))
    )
    tariff = incentive_tariff(typed)
    same = confirmed["fee_type"].eqNullSafe(tariff["fee_type"])
    return confirmed.join(tariff, same, "left").drop(tariff["fee_type"])


def unpriced_confirmations(reviewed: DataFrame, typed: DataFrame) -> DataFrame:
    """Confirmed service lines whose fee type has never carried an incentive, so
    that no amount is known; they cannot be submitted yet."""
    return _confirmed_with_tariff(reviewed, typed).filter(F.col("_amount").isNull()).select(
        *ROW_KEY, "patient", "fee_type", "processed_by"
    )


def billing_proposals(reviewed: DataFrame, typed: DataFrame) -> DataFrame:
    """One proposed incentive line per confirmed service line, in billing-line columns.

    A confirmed row has billed_10990 'N' and initials.  The amount and group
    are the incentive tariff of the line's fee type, learned from the incentive
    lines already billed; lines without one are in ``unpriced_confirmations``.
    """
    with_fee = _confirmed_with_tariff(reviewed, typed).filter(F.col("_amount").isNotNull())
    return with_fee.select(
        F.col("file").alias("file_no"),
        F.col("patient"),
        F.col("invoice").alias("invoice_no"),
        F.lit(rules.INCENTIVE_ITEM).alias("item"),
        F.col("service_date").alias("txn_date"),
        F.col("service_date"),
        F.col("account_payer_type").alias("payer_type"),
        F.col("document").alias("doc"),
        F.col("processed_by").alias("staff"),
        F.lit("Invoice").alias("txn_type"),
        F.lit(PROPOSED_STATUS).alias("txn_status"),
        F.col("_amount").cast("decimal(12,2)").alias("amount"),
        F.col("fee_type"),
        F.col("_group").alias("analysis_group"),
        F.col("item").alias("for_item"),
    )
