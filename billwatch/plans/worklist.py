"""The worklist of possibly missed incentive billings.

The day-count check supplies the rows; the invoice check only supplies the
billing details, joined on file, invoice, item and the mismatch's billing
date against the candidate's service date.  Rows with no candidate keep null
details.  Excluded items and fee types are dropped last, after every count,
so excluded lines still count toward a patient-day.

Equal rows can be very many: a line without a file number matches every birth
date without one, once as a mismatch and once as a candidate.  The plans work
on a counted worklist, which holds equal details once with their ``copies``;
``repeated`` writes the copies out, as the last step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwatch import rules
from billwatch.functions import parse_date_lenient, render_date
from billwatch.operators.birthdates import patient_birth_dates
from billwatch.operators.lines import service_lines
from billwatch.operators.ordering import first_per_group
from billwatch.operators.reconcile import day_count_mismatches, invoice_candidates
from billwatch.operators.typed import typed_billing_lines

WORKLIST = tuple(name for name, _ in rules.WORKLIST_COLUMNS)
DETAIL_COLUMNS = (
    ("payer_type", "account_payer_type"),
    ("doc", "document"),
    ("staff", "staff"),
    ("txn_type", "transaction_type"),
    ("txn_status", "transaction_status"),
    ("amount", "amount"),
    ("fee_type", "fee_type"),
    ("analysis_group", "analysis_group"),
)
REVIEW_COLUMNS = ("billed_10990", "processed_by", "notes")
COPIES = "copies"


def exclusion_list(codes: DataFrame, list_name: str) -> DataFrame:
    """The distinct codes of one list of the exclusion table, as column ``code``."""
    return codes.filter(F.col("list_name") == list_name).select("code").distinct()


def exclude(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Drop rows whose ``column`` exactly equals a code; null is never excluded.

    An anti join keeps the list a table rather than literals on the driver;
    Spark broadcasts it when its measured size allows.
    """
    return df.join(codes, df[column] == codes["code"], "left_anti")


def with_copies(worklist: DataFrame) -> DataFrame:
    """A worklist with ``copies``: its own, or 1 where its rows are written out."""
    return worklist if COPIES in worklist.columns else worklist.withColumn(COPIES, F.lit(1))


def repeated(counted: DataFrame) -> DataFrame:
    """Each row of a counted worklist as many times as it has copies."""
    copy = F.explode(F.array_repeat(F.lit(True), F.col(COPIES).cast("int"))).alias("_copy")
    return with_copies(counted).select("*", copy).drop("_copy", COPIES)


def _candidate_keys() -> list[Column]:
    return [F.col(c).alias(f"_c_{c}") for c in ("file_no", "invoice_no", "item", "service_date")]


def _same_line(m: DataFrame, c: DataFrame) -> list[Column]:
    return [
        m["file_no"].eqNullSafe(c["_c_file_no"]),
        m["invoice_no"].eqNullSafe(c["_c_invoice_no"]),
        m["item"].eqNullSafe(c["_c_item"]),
        m["txn_date"].eqNullSafe(c["_c_service_date"]),
    ]


def worklist_from(mismatches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Attach candidate details to mismatch rows: the 17 columns and their ``copies``.

    A mismatch row meets equal candidates once, with their number.
    """
    details = [F.col(src).alias(f"_c_{src}") for src, _ in DETAIL_COLUMNS]
    c = candidates.groupBy(*_candidate_keys(), *details).agg(F.count(F.lit(1)).alias("_c_copies"))
    m = mismatches
    cols: list[Column] = [
        F.col("file_no").alias("file"),
        F.col("patient"),
        F.col("invoice_no").alias("invoice"),
        F.col("item"),
        F.col("txn_date").alias("service_date"),
        F.col("birth_date").alias("date_of_birth"),
        *[F.col(f"_c_{src}").alias(dst) for src, dst in DETAIL_COLUMNS],
        *[F.lit(None).cast("string").alias(r) for r in REVIEW_COLUMNS],
        F.coalesce("_c_copies", F.lit(1)).alias(COPIES),
    ]
    return m.join(c, _same_line(m, c), "left").select(*cols)


def apply_exclusions(worklist: DataFrame, codes: DataFrame) -> DataFrame:
    """Drop excluded items, then excluded fee types."""
    items = exclusion_list(codes, rules.EXCLUDED_ITEMS_LIST)
    fees = exclusion_list(codes, rules.EXCLUDED_FEE_TYPES_LIST)
    return exclude(exclude(worklist, "item", items), "fee_type", fees)


def counted_worklist(typed: DataFrame, attendance: DataFrame, codes: DataFrame) -> DataFrame:
    """The worklist over typed billing lines, raw attendance and the exclusion table, counted."""
    births = patient_birth_dates(attendance)
    return apply_exclusions(
        worklist_from(day_count_mismatches(typed, births), invoice_candidates(typed, births)),
        codes,
    )


def _lines_of(lines: DataFrame, rows: DataFrame, **columns: str) -> DataFrame:
    """The ``lines`` that agree with one of ``rows`` in the paired columns, nulls equal."""
    wanted = rows.select(F.struct(*[F.col(c) for c in columns.values()]).alias("_wanted")).distinct()
    # Hashed rows spare the lines a sort.
    same = F.struct(*[lines[c] for c in columns]) == wanted["_wanted"]
    return lines.join(wanted.hint("shuffle_hash"), same, "left_semi")


def counted_worklist_of(
    rows: DataFrame, typed: DataFrame, attendance: DataFrame, codes: DataFrame
) -> DataFrame:
    """The part of the counted worklist with the file, invoice, item and service date of any of ``rows``.

    Counts need all lines of a patient-day, and details only the service lines
    themselves, so most lines are left out before they are matched.
    """
    births = patient_birth_dates(attendance)
    days = _lines_of(typed, rows, file_no="file", txn_date="service_date")
    mismatches = day_count_mismatches(days, births)
    line = {"file_no": "file", "invoice_no": "invoice", "item": "item"}
    services = _lines_of(service_lines(typed), rows, **line, service_date="service_date")
    return apply_exclusions(
        worklist_from(
            _lines_of(mismatches, rows, **line, txn_date="service_date"),
            invoice_candidates(typed, births, services=services),
        ),
        codes,
    )


def missed_incentive_worklist(
    typed: DataFrame, attendance: DataFrame, codes: DataFrame
) -> DataFrame:
    """The worklist with every row written out."""
    return repeated(counted_worklist(typed, attendance, codes))


def worklist_rows_without_details(
    typed: DataFrame, attendance: DataFrame, codes: DataFrame
) -> DataFrame:
    """Worklist rows whose mismatch row found no candidate, so details are null."""
    births = patient_birth_dates(attendance)
    mismatches = day_count_mismatches(typed, births)
    candidates = invoice_candidates(typed, births)
    candidates = candidates.select(*_candidate_keys()).distinct()
    alone = mismatches.join(candidates, _same_line(mismatches, candidates), "left_anti")
    # These rows have no fee type, so only their items can exclude them.
    return exclude(alone, "item", exclusion_list(codes, rules.EXCLUDED_ITEMS_LIST)).select(
        F.col("file_no").alias("file"),
        "patient",
        F.col("invoice_no").alias("invoice"),
        "item",
        F.col("txn_date").alias("service_date"),
        F.col("birth_date").alias("date_of_birth"),
    )


def report_order(df: DataFrame) -> list[Column]:
    """The report's row order: file, then service date as dd/MM/yyyy text, nulls last."""
    return [
        F.col("file").asc_nulls_last(),
        render_date("service_date").asc_nulls_last(),
    ]


def worklist_deduplicated(worklist: DataFrame) -> DataFrame:
    """One worklist row per (invoice, item): the first in report order, then by every column."""
    order = ["file", render_date("service_date"), *WORKLIST]
    return first_per_group(worklist.select(*WORKLIST), ["invoice", "item"], order)


def billing_month_slice(raw: DataFrame, month: dt.date) -> DataFrame:
    """Raw billing rows whose billing date falls in the month starting on ``month``."""
    start = F.lit(month)
    parsed = parse_date_lenient("txn_date")
    return raw.filter((parsed >= start) & (parsed < F.add_months(start, 1)))


def monthly_audit_slice(
    raw: DataFrame, attendance: DataFrame, codes: DataFrame, month: dt.date
) -> DataFrame:
    """The worklist computed over one billing month's lines alone."""
    return missed_incentive_worklist(
        typed_billing_lines(billing_month_slice(raw, month)), attendance, codes
    )


def worklist_changes(
    raw: DataFrame,
    attendance: DataFrame,
    codes: DataFrame,
    cutoff: dt.datetime,
) -> DataFrame:
    """Rows added to or resolved from the worklist by exports after ``cutoff``.

    Both worklists are counted per distinct 17-column row (nulls equal) and
    joined on all columns; each row whose count changed reports the change.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = counted_worklist(
        typed_billing_lines(raw.filter(F.col("exported_at") <= at)),
        attendance.filter(F.col("exported_at") <= at),
        codes,
    )
    after = counted_worklist(typed_billing_lines(raw), attendance, codes)
    signed = before.withColumn("_d", -F.col(COPIES)).unionByName(after.withColumn("_d", F.col(COPIES)))
    grouped = signed.groupBy(*WORKLIST).agg(F.sum("_d").alias("_net"))
    return grouped.filter(F.col("_net") != 0).select(
        *WORKLIST,
        F.when(F.col("_net") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("_net")).cast("bigint").alias(COPIES),
    )


def top_worklist_patients(worklist: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` files with most worklist rows, ranked, ties by file ascending."""
    counts = (
        with_copies(worklist)
        .filter(F.col("file").isNotNull())
        .groupBy(F.col("file").alias("File"))
        .agg(F.sum(COPIES).alias("worklist_rows"))
    )
    w = Window.orderBy(F.col("worklist_rows").desc(), F.col("File").asc())
    return (
        counts.orderBy(F.col("worklist_rows").desc(), F.col("File").asc())
        .limit(n)
        .withColumn("rank_no", F.row_number().over(w).cast("int"))
        .select("rank_no", "File", "worklist_rows")
    )
