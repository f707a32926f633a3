"""Health-care-card cohorts from the card report.

Patients aged 16 to 65 qualify for the incentive only with a health care
card.  A card number that does not read as a number counts as no card, as
does a missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwatch import rules
from billwatch.functions import age_between, to_id
from billwatch.operators.birthdates import with_age, with_birth_dates
from billwatch.operators.lines import incentive_lines, invoice_keys, service_lines
from billwatch.operators.typed import LINE_COLUMNS


def no_card_patients(registry: DataFrame) -> DataFrame:
    """Card-report rows aged 16 to 65 whose card number does not read as a number."""
    return (
        registry.select(
            to_id("file_number").alias("FILE_NUMBER"),
            to_id("health_care_card").alias("_card"),
            F.col("age"),
        )
        .filter(age_between("age") & (F.col("_card") == -1))
        .select(
            "FILE_NUMBER",
            (F.col("_card") != -1).alias("PATIENT_HEALTH_CARE_CARD"),
            age_between("age").alias("AGE"),
        )
    )


def no_card_transactions(raw_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Every raw billing line of the no-card cohort, once per cohort row of its patient."""
    cohort = no_card_patients(registry)
    lines = raw_lines.withColumn("file_no", F.coalesce(F.col("file_no"), F.lit(-1).cast("bigint")))
    return lines.join(cohort, lines["file_no"] == cohort["FILE_NUMBER"], "inner")


def null_card_patients(registry: DataFrame) -> DataFrame:
    """Card-report rows aged 16 to 65 whose card field is null or blank, before conversion."""
    blank = F.coalesce(F.btrim("health_care_card", F.lit(rules.WHITESPACE)) == "", F.lit(True))
    return registry.filter(age_between("age") & blank).select(
        to_id("file_number").alias("FILE_NUMBER"), F.col("age").alias("AGE")
    )


def card_holders(registry: DataFrame) -> DataFrame:
    """Distinct file numbers with some usable card number."""
    return (
        registry.select(
            to_id("file_number").alias("file_no"), to_id("health_care_card").alias("card_no")
        )
        .filter(F.col("card_no") != -1)
        .select("file_no")
        .distinct()
    )


def card_holder_review(typed: DataFrame, births: DataFrame, registry: DataFrame) -> DataFrame:
    """Service lines of card holders aged 16 to 65, flagged by an incentive on their invoice."""
    holders = card_holders(registry)
    billed = invoice_keys(incentive_lines(typed)).withColumn("has_incentive", F.lit(True))
    rows = with_age(with_birth_dates(service_lines(typed), births), "txn_date").filter(
        age_between("age_years")
    )
    return (
        rows.join(holders, "file_no", "left_semi")
        .join(billed, "invoice_no", "left")
        .select(
            *LINE_COLUMNS,
            "birth_date",
            "age_years",
            F.coalesce(F.col("has_incentive"), F.lit(False)).alias("has_incentive"),
        )
    )


def middle_age_incentives_without_card(
    typed: DataFrame, births: DataFrame, registry: DataFrame
) -> DataFrame:
    """Incentive lines of patients aged 16 to 65 on the billing date who hold no usable card."""
    holders = card_holders(registry)
    rows = with_age(with_birth_dates(incentive_lines(typed), births), "txn_date").filter(
        age_between("age_years")
    )
    return rows.join(holders, rows["file_no"].eqNullSafe(holders["file_no"]), "left_anti").select(
        *LINE_COLUMNS, "birth_date", "age_years"
    )


SNAPSHOT_COLUMNS = (
    "file_no",
    "surname",
    "given_name",
    "health_care_card",
    "age",
    "source_file",
    "exported_at",
)


def keyed_registry(registry: DataFrame) -> DataFrame:
    """Card-report rows keyed by numeric file number, rows giving -1 left out."""
    return registry.select(
        to_id("file_number").alias("file_no"),
        "surname",
        "given_name",
        "health_care_card",
        "age",
        "source_file",
        "exported_at",
    ).filter(F.col("file_no") != -1)


def latest_per_file(keyed: DataFrame) -> DataFrame:
    """One row per file number: the latest export wins.

    Ties on the export time go to the greatest source file, then card, then
    age, nulls lowest.  The winner is the max of a struct of those keys, an
    aggregate that combines map-side; being a max it is also idempotent and
    order-free, so merging a snapshot with new rows gives the same result
    as merging all rows at once.
    """
    best = F.max(
        F.struct(
            F.col("exported_at"),
            F.col("source_file"),
            F.col("health_care_card"),
            F.col("age"),
            F.struct("surname", "given_name").alias("_rest"),
        )
    )
    return keyed.groupBy("file_no").agg(best.alias("_w")).select(
        "file_no",
        F.col("_w._rest.surname").alias("surname"),
        F.col("_w._rest.given_name").alias("given_name"),
        F.col("_w.health_care_card").alias("health_care_card"),
        F.col("_w.age").alias("age"),
        F.col("_w.source_file").alias("source_file"),
        F.col("_w.exported_at").alias("exported_at"),
    )


def registry_snapshot_merge(registry: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """One row per parseable file number: the latest export wins.

    With an earlier ``snapshot``, new exports are merged into it, in any order.
    """
    rows = keyed_registry(registry)
    return latest_per_file(rows if snapshot is None else rows.unionByName(snapshot))


def unkeyed_registry_rows(registry: DataFrame) -> DataFrame:
    """The card-report rows that the snapshot sets aside: their file number gives -1."""
    return registry.filter(to_id("file_number") == -1)


def current_no_card_patients(registry: DataFrame) -> DataFrame:
    """Patients aged 16 to 65 without a usable card in the current registry."""
    return (
        registry_snapshot_merge(registry)
        .filter(age_between("age") & (to_id("health_care_card") == -1))
        .select("file_no", "age")
    )


def registry_card_history(registry: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per period in which a patient's card value held, across exports.

    With an earlier ``history``, exports made since are merged into it: each of its periods
    counts as one report at its start, which a later report extends or closes.
    """
    rows = keyed_registry(registry)
    if history is not None:
        known = history.select("file_no", "health_care_card", F.col("valid_from").alias("exported_at"), F.lit("").alias("source_file"))
        rows = rows.select(known.columns).unionByName(known)
    return card_periods(rows)


def card_periods(keyed: DataFrame) -> DataFrame:
    """The card periods of card-report rows keyed by file number.

    Rows of a patient are ordered by export time, source file and card (nulls
    first); a period starts where the card text differs from the previous
    row's, null equal to null, and ends where the next period starts.

    A window over a whole patient would hold a file number that carries a
    third of all rows in one task.  The previous and next rows are found
    within (patient, export day) instead; the rows across a day boundary come
    from one aggregated row per (patient, day), and only those small rows are
    ordered per patient.
    """
    order_cols = ("exported_at", "source_file", "health_care_card")
    # Rows without an export time sort first, so they take the lowest day.
    keyed = keyed.select("file_no", *order_cols).withColumn(
        "_day", F.coalesce(F.unix_date(F.to_date("exported_at")), F.lit(-(2**31)))
    )
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    in_day = Window.partitionBy("file_no", "_day").orderBy(*order)
    by_day = Window.partitionBy("file_no").orderBy("_day")

    # Struct ordering is ascending with nulls first in each field, as above.
    day_last = (
        keyed.groupBy("file_no", "_day")
        .agg(F.max(F.struct(*order_cols)).alias("_last"))
        .select("file_no", "_day", F.lag("_last").over(by_day).alias("_before"))
    )
    rows = (
        keyed.withColumn("_first_in_day", F.row_number().over(in_day) == 1)
        .withColumn("_lag", F.lag(F.struct(*order_cols)).over(in_day))
        .join(day_last, ["file_no", "_day"])
    )
    prev = F.when(F.col("_first_in_day"), F.col("_before")).otherwise(F.col("_lag"))
    starts = rows.filter(
        prev.isNull() | ~prev["health_care_card"].eqNullSafe(F.col("health_care_card"))
    ).select("file_no", "_day", *order_cols)

    day_first = (
        starts.groupBy("file_no", "_day")
        .agg(F.min(F.struct(*order_cols)).alias("_first"))
        .select("file_no", "_day", F.lead("_first").over(by_day).alias("_after"))
    )
    nxt = F.coalesce(F.lead(F.struct(*order_cols)).over(in_day), F.col("_after"))
    return (
        starts.join(day_first, ["file_no", "_day"])
        .withColumn("_next", nxt)
        .select(
            "file_no",
            "health_care_card",
            F.col("exported_at").alias("valid_from"),
            F.col("_next.exported_at").alias("valid_to"),
            F.col("_next").isNull().alias("is_current"),
        )
    )


def registry_conversion_failures(registry: DataFrame) -> DataFrame:
    """Registry rows whose file number or card text does not read as a number."""
    ws = F.lit(rules.WHITESPACE)
    file_text = F.btrim("file_number", ws)
    card_text = F.btrim("health_care_card", ws)
    bad_file = file_text.try_cast("decimal(38,18)").isNull()
    bad_card = (
        F.col("health_care_card").isNotNull()
        & (card_text != "")
        & card_text.try_cast("decimal(38,18)").isNull()
    )
    return registry.select(
        *registry.columns,
        bad_file.alias("bad_file_number"),
        F.coalesce(bad_card, F.lit(False)).alias("bad_card"),
    ).filter(F.col("bad_file_number") | F.col("bad_card"))


def registry_age_check(registry: DataFrame, births: DataFrame) -> DataFrame:
    """Registry ages that disagree with the age from the attendance birth date."""
    rows = registry.select(
        to_id("file_number").alias("file_no"), "age", "exported_at"
    ).filter((F.col("file_no") != -1) & F.col("age").isNotNull())
    pairs = births.filter(F.col("birth_date").isNotNull()).select("file_no", "birth_date")
    computed = F.floor(
        F.datediff(F.to_date("exported_at"), F.col("birth_date")) / F.lit(rules.DAYS_PER_YEAR)
    ).cast("int")
    return (
        rows.join(pairs, "file_no")
        .withColumn("computed_age", computed)
        .filter(F.col("computed_age") != F.floor("age"))
        .select("file_no", "age", "birth_date", "computed_age", "exported_at")
    )


def card_on_billing_date(typed: DataFrame, registry: DataFrame) -> DataFrame:
    """Each service line with the card on record on its billing date, and when it was reported.

    The last report up to that date counts; both columns are null where there was
    none.  It is looked up once per patient and day, among one report a day, so that
    a patient's lines never meet all of the patient's reports.
    """
    lines = service_lines(typed).select("file_no", "invoice_no", "item", "txn_date", "doc", "amount")
    last = F.max(F.struct("exported_at", "source_file", "health_care_card"))
    reports = keyed_registry(registry).groupBy("file_no", F.to_date("exported_at").alias("txn_date")).agg(last.alias("report"))
    asked = lines.filter(F.col("file_no").isNotNull()).select("file_no", "txn_date").distinct()
    so_far = Window.partitionBy("file_no").orderBy("txn_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (
        asked.withColumn("asked", F.lit(True))
        .unionByName(reports, allowMissingColumns=True)
        .withColumn("report", F.last("report", ignorenulls=True).over(so_far))
        .filter("asked")
        .select("file_no", "txn_date", "report.health_care_card", F.col("report.exported_at").alias("reported_at"))
    )
    return lines.join(known, ["file_no", "txn_date"], "left").select(*lines.columns, "health_care_card", "reported_at")
