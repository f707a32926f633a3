"""Reversal cancelling against a direct Python version, over one busy group.

The lines are made up for the test: one patient, invoice and item billed
over many days, with reversals, rebillings, a null amount and another size.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from billwatch.operators.reversals import net_counts, net_reversals
from billwatch.plans.recovery import lines_exported_once

SCHEMA = (
    "file_no bigint, patient string, invoice_no bigint, item string, txn_date date, "
    "service_date date, payer_type string, doc string, staff string, txn_type string, "
    "txn_status string, amount decimal(12,2), fee_type string, analysis_group string"
)


def brute_net(rows):
    groups = defaultdict(list)
    out = []
    for r in rows:
        amount = r[11]
        if amount is None or amount == 0:
            out.append(r)
        else:
            groups[(r[0], r[2], r[3], abs(amount))].append(r)

    def key(r):
        return tuple((v is None, v) for v in (r[4], r[5], *[r[i] for i in range(14) if i not in (4, 5)]))

    for members in groups.values():
        pos = sorted((r for r in members if r[11] > 0), key=key)
        neg = sorted((r for r in members if r[11] < 0), key=key)
        n = min(len(pos), len(neg))
        out.extend(pos[n:])
        out.extend(neg[n:])
    return Counter(out)


def busy_group():
    rng = random.Random(7)
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(400):
        day = start + dt.timedelta(days=rng.randrange(30))
        size = Decimal("41.40") if rng.random() < 0.8 else Decimal("80.10")
        sign = -1 if rng.random() < 0.35 else 1
        amount = None if rng.random() < 0.02 else size * sign
        staff = rng.choice(["KT", "AB", None])
        rows.append((1, "WALK-IN, Casual", -1, "23", day, day, "Medicare", "DA", staff,
                     "Reversal" if sign < 0 else "Invoice", "Paid", amount, "Bulk", "GP"))
    return rows


def test_busy_group_cancels_like_the_direct_version(spark):
    rows = busy_group()
    got = Counter(tuple(r) for r in net_reversals(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == brute_net(rows)


def test_days_alone_are_counted_without_ranking_lines(spark):
    rows = busy_group()
    left = net_reversals(spark.createDataFrame(rows, SCHEMA), "txn_date", "amount")
    assert Counter(tuple(r) for r in left.collect()) == Counter((r[4], r[11]) for r in brute_net(rows).elements())
    assert "Join" not in left._jdf.queryExecution().executedPlan().toString()


def test_counts_are_those_of_the_lines_left(spark):
    rows = busy_group()
    left = Counter((r[4], r[8]) for r in brute_net(rows).elements() if r[11] is None or r[11] > 0)
    lines = spark.createDataFrame(rows, SCHEMA)
    counted = lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
    got = {(r["txn_date"], r["staff"]): r["n"] for r in net_counts(counted, "txn_date", "staff").collect()}
    assert got == left


def test_lines_cross_the_network_once(spark):
    lines = spark.createDataFrame(busy_group(), SCHEMA).withColumn("source_file", F.lit("a/b.csv"))
    plan = lines_exported_once(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
