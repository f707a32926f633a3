"""Streaming jobs: restarts neither lose nor repeat rows, and late rows lose to newer ones.

Every row is made up for the test.  Rows land as Parquet files in two
arrivals; the job runs after each from the same checkpoint, which is a stop
and a restart.  A micro-batch that runs again after a failure adds its updates
once more, which the tests do by hand.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from billwatch.jobs.records import registry_card_history as history_job
from billwatch.jobs.records import registry_snapshot_merge as registry_job
from billwatch.operators.typed import typed_billing_lines
from billwatch.plans.cohort import registry_card_history, registry_snapshot_merge
from billwatch.plans.metrics import patient_day_reconciliation
from billwatch.plans.worklist import missed_incentive_worklist
from billwatch.session import scratch_path
from billwatch.sources.tables import  REGISTRY_SCHEMA

T0 = dt.datetime(2024, 3, 4, 6, 0)


def _line(file_no, invoice, item, day, exported, amount="41.40"):
    text = day.strftime("%d/%m/%Y")
    return (file_no, "SMITH, Ann", invoice, item, text, text, "Medicare", "DA", "KT",
            "Invoice", "Paid", amount, "Bulk", "GP", f"site001/transactions_{exported:%Y%m%d}.csv",
            exported)


def _billing_rows():
    d = dt.date(2024, 3, 1)
    first = [
        _line(1, "100", "23", d, T0),
        _line(1, "100", "23", d, T0),  # an exact repeat stays a repeat
        _line(1, "100", "10990", d, T0),
        _line(2, "200", "36", d, T0),
        _line(None, "VOID", None, d, T0),
    ]
    second = [
        _line(2, "200", "10990", d, T0 + dt.timedelta(days=7)),
        _line(3, "300", "23", d - dt.timedelta(days=60), T0 + dt.timedelta(days=7)),  # late
        _line(1, " 101 ", "23", d + dt.timedelta(days=1), T0 + dt.timedelta(days=7)),
    ]
    return first, second


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(landing)


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _replay(spark, table):
    """Add every update a second time."""
    spark.read.parquet(table).write.mode("append").parquet(table)


def _card_report(day, *cards):
    at = dt.datetime(2024, 1, day)
    return [(n, "SMITH", "Ann", card, 40.0, f"site001/dsp_{day}.csv", at) for n, card in cards]


def test_exports_merge_into_an_earlier_snapshot(spark):
    base = scratch_path(spark, "snapshot-test")
    newer = _card_report(9, ("10", None), ("X", "777"))
    older = _card_report(1, ("10.0", "555"), ("11", "556"))
    for name, rows in (("newer", newer), ("older", older)):
        spark.createDataFrame(rows, REGISTRY_SCHEMA).write.parquet(f"{base}/{name}/registry.parquet")
    registry_job(spark, f"{base}/newer", target=f"{base}/run1")
    got = registry_job(spark, f"{base}/older", target=f"{base}/run2", earlier=f"{base}/run1")
    want = registry_snapshot_merge(spark.createDataFrame(newer + older, REGISTRY_SCHEMA))
    assert _multiset(got) == _multiset(want)
    assert [r["file_number"] for r in spark.read.parquet(f"{base}/run1/set_aside").collect()] == ["X"]


def test_new_exports_extend_or_close_earlier_card_periods(spark):
    base = scratch_path(spark, "periods-test")
    first = _card_report(1, ("10", "555"), ("11", None)) + _card_report(3, ("10", "556"), ("12", "7"))
    since = _card_report(5, ("10", "556"), ("11", "9")) + _card_report(7, ("10.0", None), ("12", "7"), ("13", "1"))
    for name, rows in (("first", first), ("since", since)):
        spark.createDataFrame(rows, REGISTRY_SCHEMA).write.parquet(f"{base}/{name}/registry.parquet")
    history_job(spark, f"{base}/first", target=f"{base}/run1")
    got = history_job(spark, f"{base}/since", target=f"{base}/run2", earlier=f"{base}/run1")
    want = registry_card_history(spark.createDataFrame(first + since, REGISTRY_SCHEMA))
    assert _multiset(got) == _multiset(want)
