"""Months in which a clinic began to bill incentives clearly more or less often."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch.operators.birthdates import patient_birth_dates
from billwatch.operators.typed import typed_billing_lines
from billwatch.plans.metrics import monthly_incentive_capture
from billwatch.plans.sites import with_site

# How much better two rates must fit the months than one, in units of log-likelihood.
LEAST_GAIN = 6.0
# Gains closer than this are ties, of which the earliest month counts.
TIE = 1e-9

Month = tuple[int, int]
RUNS = "array<struct<first:int,last:int>>"
RUNS_ARROW = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def fit(months: list[Month]) -> float:
    """Log-likelihood of months (days, days with an incentive) under their common rate."""
    n, k = (sum(x) for x in zip(*months))
    return sum(part * log(part / n) for part in (k, n - k) if part)


def steady_runs(months: list[Month], start: int = 0) -> list[tuple[int, int]]:
    """First and last place of each run of months without a break."""
    whole = fit(months)
    best, split = LEAST_GAIN - 2 * TIE, 0
    for i in range(1, len(months)):
        gain = fit(months[:i]) + fit(months[i:]) - whole
        if gain > best + TIE:
            best, split = gain, i
    if not split:
        return [(start, start + len(months) - 1)]
    return steady_runs(months[:split], start) + steady_runs(months[split:], start + split)


def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for sites in batches:
        found = ([(m["eligible_days"], m["days_with_incentive"]) for m in months] for months in sites.to_pylist())
        yield pa.array([[{"first": a, "last": b} for a, b in steady_runs(months)] for months in found], type=RUNS_ARROW)


def capture_breaks(billing: DataFrame, attendance: DataFrame) -> DataFrame:
    """One row per site and run of months in which its share of billed incentives was steady.

    Sites are told by the folder of their exports.  A site has one short row per month,
    so its whole history fits in one value.
    """
    typed = with_site(typed_billing_lines(billing))
    births = patient_birth_dates(with_site(attendance), "site")
    months = (
        monthly_incentive_capture(typed, births, "site")
        .groupBy("site")
        .agg(F.array_sort(F.collect_list(F.struct("month", "eligible_days", "days_with_incentive"))).alias("months"))
    )
    runs = months.select("site", "months", F.inline(F.arrow_udf(_runs, returnType=RUNS)("months")))
    run = F.expr("slice(months, first + 1, last - first + 1)")
    total = {c: F.aggregate(run[c], F.lit(0).cast("bigint"), lambda a, b: a + b) for c in ("eligible_days", "days_with_incentive")}
    return runs.select(
        "site",
        F.get("months", "first")["month"].alias("first_month"),
        F.get("months", "last")["month"].alias("last_month"),
        *(column.alias(name) for name, column in total.items()),
    ).withColumn("capture_rate", F.col("days_with_incentive") / F.col("eligible_days"))
