"""Which service each incentive billing belongs to.

An incentive can stand for one service of its patient billed at most two weeks before
or after it.  Of all ways to pair them, the one with the fewest days between partners
counts, where a service left alone weighs more than any pair.

Only dates decide, so the pairing works on counts per patient and day.  However many
lines a patient has, there is one short row for each day, and the lines themselves never
meet in one task.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwatch.functions import is_incentive
from billwatch.plans.recovery import of_eligible_age, owing_services, standing_lines
from billwatch.session import stored

# Days apart at most; a service left alone weighs one day more.
MOST_APART = 14
ALONE = MOST_APART + 1
# Rows made from one counted row at a time.
REPEATS = 10_000

PAIRS = "array<struct<txn_date:date,incentive_date:date,n:bigint>>"
PAIRS_ARROW = pa.list_(pa.struct([("txn_date", pa.date32()), ("incentive_date", pa.date32()), ("n", pa.int64())]))

Day = tuple[int, int, int]


def carried(days: list[Day]) -> list[int]:
    """What crosses the gap after each day in a pairing of least weight: so many services
    that wait for a later incentive, or, if negative, incentives for a later service.

    The least weight so far is a convex function of what is carried.  A service can always
    be left alone and an incentive always be unused, so its slopes run from ``-ALONE`` to
    0, and the places where the slope rises by one describe it.
    """
    rises = [0] * ALONE
    limits = []
    for (day, services, incentives), (after, *_) in zip(days, days[1:]):
        gap = min(after - day, ALONE)
        # Each day of the gap adds one for everything carried, waiting either way.
        steps = sorted([x + services - incentives for x in rises] + [0] * (2 * gap))
        limits.append((steps[gap - 1], steps[gap + ALONE]))
        rises = steps[gap : gap + ALONE]
    out = [0]
    for (low, high), (_, services, incentives) in zip(reversed(limits), reversed(days)):
        out.append(min(max(out[-1] - services + incentives, low), high))
    return out[::-1]


def pair_days(days: list[Day]) -> list[tuple[int, int | None, int]]:
    """(service day, incentive day or None, number) for all services of one patient, from
    (day, services, incentives) in order of days."""
    out = [(day, day, min(services, incentives)) for day, services, incentives in days]
    # Equal days always pair; what is left of a day is of one kind.
    rest = [(d, s - min(s, i), i - min(s, i)) for d, s, i in days if s != i]
    waiting: tuple[deque, deque] = deque(), deque()

    def take(kind: int, most: int) -> tuple[int, int]:
        day, n = waiting[kind].popleft()
        if n > most:
            waiting[kind].appendleft((day, n - most))
        return day, min(n, most)

    for (day, *counts), carry in zip(rest, carried(rest) if rest else []):
        for kind in (0, 1):
            if counts[kind]:
                waiting[kind].append((day, counts[kind]))
        services, incentives = (sum(n for _, n in q) - max(c, 0) for q, c in zip(waiting, (carry, -carry)))
        pairs = min(services, incentives)
        services, incentives = services - pairs, incentives - pairs
        while pairs:
            billed, n = take(1, pairs)
            pairs -= n
            while n:
                served, m = take(0, n)
                n -= m
                out.append((served, billed if abs(served - billed) <= MOST_APART else None, m))
        while services:
            served, n = take(0, services)
            services -= n
            out.append((served, None, n))
        while incentives:
            incentives -= take(1, incentives)[1]
    return [x for x in out if x[2]]


def _pair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for patients in batches:
        out = []
        for days in patients.to_pylist():
            pairs = pair_days(sorted((x["day"], x["services"], x["incentives"]) for x in days))
            out.append([{"txn_date": d, "incentive_date": i, "n": n} for d, i, n in pairs])
        yield pa.array(out, type=PAIRS_ARROW)


def repeated(n: Column) -> Column:
    """Array of as many elements as ``n`` has blocks of ``REPEATS``: the size of each."""
    blocks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / REPEATS))
    return F.transform(blocks, lambda b: F.least(n - b * REPEATS, F.lit(REPEATS)))


def incentive_pairing(typed: DataFrame, births: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per service line of an eligible patient-day, with the date of its incentive.

    ``incentive_date`` and ``days_apart`` are null for a service left without one.
    """
    keys = ["file_no", "txn_date", "invoice_no", "item"]
    lines = stored(standing_lines(typed, *keys, "fee_type").filter(F.col("txn_date").isNotNull()), "standing-lines")
    services = of_eligible_age(owing_services(lines, codes), births).groupBy(*keys).agg(F.sum("n").alias("n"))
    services = stored(services, "owing-services")

    day = ["file_no", F.unix_date("txn_date").alias("day")]
    days = (
        services.select(*day, F.col("n").alias("services"), F.lit(0).alias("incentives"))
        .unionByName(lines.filter(is_incentive("item")).select(*day, F.lit(0).alias("services"), F.col("n").alias("incentives")))
        .groupBy("file_no", "day")
        .agg(F.sum("services").alias("services"), F.sum("incentives").alias("incentives"))
    )
    patients = days.groupBy("file_no").agg(F.collect_list(F.struct("day", "services", "incentives")).alias("days"))
    pair = F.arrow_udf(_pair, returnType=PAIRS)
    pairs = (
        patients.filter(F.exists("days", lambda d: d["services"] > 0))
        .select("file_no", F.inline(pair("days")))
        .groupBy("file_no", "txn_date", "incentive_date")
        .agg(F.sum("n").alias("n"))
    )

    # The services of a day, in any order, take its partners in order of their dates.
    def places(rows: DataFrame, *order: str) -> DataFrame:
        until = F.sum("n").over(Window.partitionBy("file_no", "txn_date").orderBy(*order))
        return rows.withColumn("until", until).withColumn("since", F.col("until") - F.col("n")).drop("n")

    s, p = places(services, "invoice_no", "item").alias("s"), places(pairs, "incentive_date").alias("p")
    common = F.least("s.until", "p.until") - F.greatest("s.since", "p.since")
    same_day = (F.col("s.file_no") == F.col("p.file_no")) & (F.col("s.txn_date") == F.col("p.txn_date"))
    return (
        s.join(p, same_day & (common > 0))
        .select(*(f"s.{k}" for k in keys), "incentive_date", F.explode(repeated(common)).alias("n"))
        .select(*keys, "incentive_date", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))))
        .select(
            "file_no",
            "invoice_no",
            "item",
            "txn_date",
            "incentive_date",
            F.abs(F.datediff("incentive_date", "txn_date")).alias("days_apart"),
        )
    )
