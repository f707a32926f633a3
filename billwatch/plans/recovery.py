"""Incentive money still to claim.

The worklist compares counts as exported.  These plans first undo what distorts
them, lines exported again and billings reversed, and then state how many
incentives each patient-day lacks, and which ones staff believe to be billed
though no export shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwatch import rules
from billwatch.functions import age_outside, age_years, is_incentive, parse_date_lenient, to_id
from billwatch.operators.birthdates import parsed_birth_dates
from billwatch.operators.reversals import net_counts, net_reversals
from billwatch.operators.typed import LINE_COLUMNS
from billwatch.plans.worklist import exclude, exclusion_list

CONFIRMED_BILLED = "Y"
PAID, REJECTED = "PAID", "REJECTED"


def lines_exported_once(typed: DataFrame) -> DataFrame:
    """Distinct lines with ``copies``, the most that any one export file holds of each.

    A line exported again in a later file counts once; repeats within one
    file are genuine and stay.  The lines cross the network once, by what also keeps
    a reversal's day together.
    """
    together = typed.select(*LINE_COLUMNS, "source_file").repartition("file_no", "invoice_no", "item", "txn_date")
    per_file = together.groupBy(*LINE_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy(*LINE_COLUMNS).agg(F.max("_n").alias("copies"))


def standing_lines(typed: DataFrame, *keys: str) -> DataFrame:
    """Lines that count, once copies and cancelled reversals are gone, as their number
    ``n`` per ``keys``.  Lines without a patient and those of negative amount don't count."""
    # Reversals cancel within a patient, so lines without one can go first.
    return net_counts(lines_exported_once(typed.filter(F.col("file_no").isNotNull())), *keys)


def owing_services(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Service lines but those of an excluded item or fee type, which owe no incentive."""
    services = exclude(lines.filter(~is_incentive("item")), "item", exclusion_list(codes, rules.EXCLUDED_ITEMS_LIST))
    return exclude(services, "fee_type", exclusion_list(codes, rules.EXCLUDED_FEE_TYPES_LIST))


def of_eligible_age(days: DataFrame, births: DataFrame, date: str = "txn_date") -> DataFrame:
    """Rows whose patient, by any recorded birth date, is below 16 or above 65 on ``date``."""
    born = parsed_birth_dates(births).withColumnRenamed("file_no", "_file_no").distinct()
    eligible = (days["file_no"] == born["_file_no"]) & age_outside(age_years(date, "birth_date"))
    return days.join(born, eligible, "left_semi")


def owed_incentives(typed: DataFrame, births: DataFrame, codes: DataFrame) -> DataFrame:
    """Patient-days of eligible patients with more services than incentives.

    Services of an excluded item or fee type owe none.  A patient is eligible
    when any of their birth dates puts them below 16 or above 65 on the day.
    """
    # One short row per patient-day, item and fee type goes on from here.
    counts = standing_lines(typed, "file_no", "txn_date", "item", "fee_type")
    incentives = counts.filter(is_incentive("item"))
    both = owing_services(counts, codes).withColumn("_service", F.lit(True)).unionByName(
        incentives.withColumn("_service", F.lit(False))
    )
    days = (
        both.groupBy("file_no", "txn_date")
        .agg(
            F.sum(F.when(F.col("_service"), F.col("n")).otherwise(0)).alias("services"),
            F.sum(F.when(~F.col("_service"), F.col("n")).otherwise(0)).alias("incentives"),
        )
        .withColumn("owed", F.col("services") - F.col("incentives"))
        .filter(F.col("owed") > 0)
    )
    return of_eligible_age(days, births)


def claimed_incentives_missing(entries: DataFrame, typed: DataFrame) -> DataFrame:
    """Review entries answered 'Y' for which no standing incentive line is found.

    An incentive counts for an entry by its invoice number, unless unreadable, or
    by patient and billing date.  One billed and reversed does not count.
    """
    claimed = entries.filter(
        F.upper(F.btrim("billed_10990", F.lit(rules.WHITESPACE))) == CONFIRMED_BILLED
    ).select(
        "entry_id",
        "file_no",
        to_id("invoice_no").alias("invoice_no"),
        "item",
        parse_date_lenient("service_date").alias("service_date"),
        "processed_by",
        "notes",
    )
    # Reversals cancel within an item, so the other lines can go first.
    billed = net_reversals(typed.filter(is_incentive("item"))).filter(F.col("amount") > 0)
    invoices = billed.filter(F.col("invoice_no") != -1).select("invoice_no").distinct()
    days = billed.select("file_no", F.col("txn_date").alias("service_date")).distinct()
    return (
        claimed.join(invoices, "invoice_no", "left_anti")
        .join(days, ["file_no", "service_date"], "left_anti")
        .select(*claimed.columns)
    )


def rejected_incentives_to_rebill(typed: DataFrame) -> DataFrame:
    """Patients' service dates whose incentive was never paid and is rejected as last exported."""
    status = F.coalesce(F.upper(F.btrim("txn_status", F.lit(rules.WHITESPACE))), F.lit(""))
    billed = typed.filter(
        is_incentive("item") & (F.col("amount") > 0) & F.col("file_no").isNotNull() & F.col("service_date").isNotNull()
    )
    by_export_day = billed.groupBy("file_no", "service_date", F.to_date("exported_at").alias("exported")).agg(
        F.bool_or(status == PAID).alias("paid"),
        F.bool_and(status == REJECTED).alias("rejected"),
        F.max("amount").alias("amount"),
    )
    latest = F.max(F.struct(F.col("exported").alias("last_exported"), "rejected", "amount"))
    return (
        by_export_day.groupBy("file_no", "service_date")
        .agg(F.bool_or("paid").alias("paid"), latest.alias("latest"))
        .filter(~F.col("paid") & F.col("latest.rejected"))
        .select("file_no", "service_date", "latest.last_exported", "latest.amount")
    )


def time_to_incentive(typed: DataFrame, births: DataFrame) -> DataFrame:
    """Share of eligible services whose incentive is exported within so many days.

    A case is a patient's service date.  Cases still without an incentive count as
    long as they have been observed, up to the latest export, and not as if they
    would never get one (the Kaplan-Meier estimate).
    """
    pair = ["file_no", "service_date"]
    known = typed.filter(F.col("file_no").isNotNull() & F.col("service_date").isNotNull())
    cases = known.groupBy(*pair).agg(
        F.bool_or(~is_incentive("item")).alias("served"),
        F.min(F.when(is_incentive("item"), F.to_date("exported_at"))).alias("billed_on"),
    )
    cases = of_eligible_age(cases.filter("served"), births, "service_date")
    until = F.coalesce("billed_on", typed.select(F.to_date(F.max("exported_at"))).scalar())
    lengths = (
        cases.groupBy(F.greatest(F.datediff(until, "service_date"), F.lit(0)).alias("days"))
        .agg(F.count("*").alias("cases"), F.count("billed_on").alias("billed"))
    )
    # One row per number of days from here on.
    longer = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("at_risk", F.sum("cases").over(longer))
        .withColumn("billed_share", 1 - F.product(1 - F.col("billed") / F.col("at_risk")).over(so_far))
        .filter("billed > 0")
        .select("days", "at_risk", "billed", "billed_share")
    )
