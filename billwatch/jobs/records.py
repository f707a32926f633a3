"""Jobs over the card report, reversals, export quality and capture measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwatch.operators import reversals as V
from billwatch.operators.birthdates import patient_birth_dates
from billwatch.operators.typed import typed_billing_lines
from billwatch.plans import breaks as B
from billwatch.plans import cohort as C
from billwatch.plans import companions as CO
from billwatch.plans import identity as I
from billwatch.plans import model as OM
from billwatch.plans import metrics as M
from billwatch.plans import quality as Q
from billwatch.plans import pairing as P
from billwatch.plans import recovery as RC
from billwatch.session import scratch_path
from billwatch.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "billing_lines")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return typed_billing_lines(_raw(spark, folder))


def _births(spark: SparkSession, folder: str) -> DataFrame:
    return patient_birth_dates(read_table(spark, folder, "attendance"))


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry")


def no_card_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Card-report rows aged 16 to 65 without a usable card."""
    return C.no_card_patients(_registry(spark, folder))


def no_card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """All raw billing lines of the no-card cohort."""
    return C.no_card_transactions(_raw(spark, folder), _registry(spark, folder))


def null_card_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Card-report rows aged 16 to 65 with an empty card field."""
    return C.null_card_patients(_registry(spark, folder))


def card_holder_review(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines of card holders aged 16 to 65, flagged by an invoice incentive."""
    return C.card_holder_review(_lines(spark, folder), _births(spark, folder), _registry(spark, folder))


def middle_age_incentives_without_card(spark: SparkSession, folder: str) -> DataFrame:
    """Incentive lines of patients aged 16 to 65 without a usable card."""
    return C.middle_age_incentives_without_card(
        _lines(spark, folder), _births(spark, folder), _registry(spark, folder)
    )


def registry_snapshot_merge(
    spark: SparkSession, folder: str, target: str | None = None, earlier: str | None = None
) -> DataFrame:
    """The current registry: one row per file number, latest export winning.

    The snapshot and the rows set aside are written to ``target``, a new folder
    (by default under the session's shared one).  ``earlier`` is the target of
    an earlier run, whose snapshot the exports in ``folder`` are merged into.
    """
    exports = _registry(spark, folder)
    target = target or scratch_path(spark, "registry")
    before = spark.read.parquet(f"{earlier}/snapshot") if earlier else None
    C.unkeyed_registry_rows(exports).write.parquet(f"{target}/set_aside")
    C.registry_snapshot_merge(exports, before).write.parquet(f"{target}/snapshot")
    return spark.read.parquet(f"{target}/snapshot")


def current_no_card_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients aged 16 to 65 without a usable card in the current registry."""
    return C.current_no_card_patients(_registry(spark, folder))


def registry_card_history(
    spark: SparkSession, folder: str, target: str | None = None, earlier: str | None = None
) -> DataFrame:
    """Periods in which each patient's card value held.

    They are written to ``target``, a new folder (by default under the session's shared
    one).  ``earlier`` is the target of an earlier run, whose periods the exports in
    ``folder``, made since, extend or close.
    """
    target = target or scratch_path(spark, "card-history")
    before = spark.read.parquet(earlier) if earlier else None
    C.registry_card_history(_registry(spark, folder), before).write.parquet(target)
    return spark.read.parquet(target)


def registry_conversion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows whose file or card number does not read as a number."""
    return C.registry_conversion_failures(_registry(spark, folder))


def registry_age_check(spark: SparkSession, folder: str) -> DataFrame:
    """Registry ages disagreeing with attendance birth dates."""
    return C.registry_age_check(_registry(spark, folder), _births(spark, folder))


def net_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines after reversals cancel their originals."""
    return V.net_reversals(_lines(spark, folder))


def owed_incentives(spark: SparkSession, folder: str) -> DataFrame:
    """How many incentives each eligible patient-day still lacks."""
    codes = read_table(spark, folder, "exclusion_codes")
    return RC.owed_incentives(_lines(spark, folder), _births(spark, folder), codes)


def incentive_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Each service line with the date of the incentive that stands for it."""
    return P.incentive_pairing(
        _lines(spark, folder), _births(spark, folder), read_table(spark, folder, "exclusion_codes")
    )


def card_on_billing_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each service line with the card on record on its billing date."""
    return C.card_on_billing_date(_lines(spark, folder), _registry(spark, folder))


def rejected_incentives_to_rebill(spark: SparkSession, folder: str) -> DataFrame:
    """Incentives rejected as last exported and never paid."""
    return RC.rejected_incentives_to_rebill(_lines(spark, folder))


def time_to_incentive(spark: SparkSession, folder: str) -> DataFrame:
    """Share of incentives exported within so many days of the service."""
    return RC.time_to_incentive(_lines(spark, folder), _births(spark, folder))


def capture_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of months in which a site billed incentives at a steady rate."""
    return B.capture_breaks(_raw(spark, folder), read_table(spark, folder, "attendance"))


def companion_items(spark: SparkSession, folder: str) -> DataFrame:
    """Patient-days that lack an item usually billed with theirs."""
    billed = V.net_reversals(_lines(spark, folder), "file_no", "txn_date", "item")
    return CO.companion_items(billed, scratch_path(spark, "companion-rules"))


def claimed_incentives_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Review entries that state a billed incentive which no export shows."""
    return RC.claimed_incentives_missing(
        read_table(spark, folder, "review_entries"), _lines(spark, folder)
    )


def unmatched_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Negative lines left after cancellation."""
    return V.unmatched_reversals(_lines(spark, folder))


def net_billed_by_item_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net lines and amount per item and billing month."""
    return V.net_billed_by_item_month(_lines(spark, folder))


def conversion_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set failing lines aside with their reason and pass the rest on typed.

    Both tables are written under the session's shared folder; the result is
    the quarantine table as written.
    """
    raw = _raw(spark, folder)
    base = scratch_path(spark, "quarantine")
    Q.conversion_failures(raw).write.mode("overwrite").parquet(f"{base}/failed")
    Q.passed_lines(raw).write.mode("overwrite").parquet(f"{base}/typed")
    return spark.read.parquet(f"{base}/failed")


def invoice_number_parse(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct raw invoice text converts."""
    return Q.invoice_number_parse(_raw(spark, folder))


def bad_invoice_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice texts that merge into -1."""
    return Q.bad_invoice_numbers(_raw(spark, folder))


def repeated_billing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Billing lines exported more than once."""
    return Q.repeated_billing_lines(_raw(spark, folder))


def late_billed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines billed after the day of their service."""
    return Q.late_billed_lines(_lines(spark, folder))


def export_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows, date range and late rows."""
    return Q.export_lateness(_raw(spark, folder))


def site_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: volume and dirty line counts."""
    return Q.site_quality_summary(_raw(spark, folder))


def birth_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with more than one birth date text."""
    return Q.birth_date_conflicts(read_table(spark, folder, "attendance"))


def patients_without_birth_date(spark: SparkSession, folder: str) -> DataFrame:
    """Billed patients without a usable birth date."""
    return Q.patients_without_birth_date(_lines(spark, folder), _births(spark, folder))


def attendances_without_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Attended appointments with no billing line that day."""
    return Q.attendances_without_billing(read_table(spark, folder, "attendance"), _raw(spark, folder))


def patient_day_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient-day service, incentive and invoice counts."""
    return M.patient_day_reconciliation(_lines(spark, folder))


def monthly_incentive_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: eligible patient-days and those with an incentive."""
    return M.monthly_incentive_capture(_lines(spark, folder), _births(spark, folder))


def incentive_capture_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Per doctor and month: eligible patient-days and those with an incentive."""
    return M.incentive_capture_by_doctor(_lines(spark, folder), _births(spark, folder))


def services_without_incentive_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: service lines and those on invoices without an incentive."""
    return M.services_without_incentive_by_item(_lines(spark, folder))


def age_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Patient-days per month and age band."""
    return M.age_band_profile(_lines(spark, folder), _births(spark, folder))


def top_service_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most billed service items."""
    return M.top_service_items(_raw(spark, folder))


def approx_patients_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per billing month."""
    return M.approx_patients_by_month(_raw(spark, folder))


def capture_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Billing totals per site, doctor, item and month with all subtotals."""
    return M.capture_rollup(_lines(spark, folder))


def staff_billing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of billing exports per site."""
    return M.export_sessions(_raw(spark, folder))


def patient_count_sketches(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Estimated distinct patients per month over all sites, from stored sketches.

    The sketches, one per site and month, are written to ``target``, a new folder (by
    default under the session's shared one), where later questions can be put to them.
    """
    target = target or scratch_path(spark, "patient-sketches")
    M.patient_sketches(_lines(spark, folder)).write.parquet(target)
    return M.patients_from_sketches(spark.read.parquet(target), "month")


def approx_export_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated export lag quantiles per billing month."""
    return M.approx_export_lag_quantiles(_raw(spark, folder))


def threshold_gap_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines of patients between 65 and 66 on the service date."""
    return M.threshold_gap_lines(_lines(spark, folder), _births(spark, folder))


def duplicate_patient_files(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of file numbers linked by shared cards or name and birth date."""
    return I.duplicate_patient_files(
        _raw(spark, folder), _births(spark, folder), _registry(spark, folder)
    )


def incentive_omission_model(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible service lines scored by the learned likelihood their incentive was omitted."""
    return OM.incentive_omission_scores(
        _lines(spark, folder), _births(spark, folder), _registry(spark, folder)
    )
