"""Cancelling reversals against the lines they reverse.

A reversal repeats a billed line with the amount negated, often followed by
the same line billed again.  Within a group of equal (file, invoice, item)
and equal absolute amount, each negative line cancels one positive line, the
earliest of each sign first, so a genuine repeat billing survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwatch.operators.typed import LINE_COLUMNS
from billwatch.session import stored

GROUP = ("file_no", "invoice_no", "item")
SIZED = (*GROUP, "_size")
SIGN_DAY = (*SIZED, "_sign", "txn_date")
DAY_COLUMNS = (*GROUP, "txn_date", "amount")


def _keyed(counted: DataFrame) -> DataFrame:
    sign = F.when(F.col("amount") > 0, F.lit(1)).when(F.col("amount") < 0, F.lit(-1))
    return counted.withColumns({"_sign": sign, "_size": F.abs("amount"), "_copies": F.col("copies")}).drop("copies")


def _place() -> Column:
    """How many copies of a line's day and sign stand up to it, itself included."""
    # The other columns are the same all over a day's lines of one sign.
    order = ["service_date", *(c for c in LINE_COLUMNS if c not in (*GROUP, "txn_date", "service_date", "amount"))]
    day = Window.partitionBy(*SIGN_DAY).orderBy(*(F.col(c).asc_nulls_last() for c in order))
    return F.sum("_copies").over(day.rowsBetween(Window.unboundedPreceding, 0))


def _same(left: DataFrame, right: DataFrame, keys: tuple[str, ...], prefix: str) -> list[Column]:
    return [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys]


def _days(keyed: DataFrame) -> DataFrame:
    """Per (group, sign, billing date): its lines, how many lines of each sign cancel in
    the group, and how many of the sign stand on earlier dates.

    A window over a whole group would put a hot group (the walk-in
    placeholder's unreadable invoices, say) into one task.  These counts combine
    before their shuffle and hold one row per group's day.
    """
    per_day = keyed.groupBy(*SIGN_DAY).agg(F.sum("_copies").alias("_c"))
    group = Window.partitionBy(*SIZED)
    earlier = Window.partitionBy(*SIZED, "_sign").orderBy(F.col("txn_date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    positive, negative = (F.sum(F.when(F.col("_sign") == sign, F.col("_c")).otherwise(0)).over(group) for sign in (1, -1))
    return per_day.withColumn("_cancel", F.least(positive, negative)).withColumn(
        "_offset", F.coalesce(F.sum("_c").over(earlier), F.lit(0))
    )


def _cancelling_days(keyed: DataFrame) -> DataFrame:
    """The days of groups holding both signs, with keys to join lines on."""
    return (
        _days(keyed.filter(F.col("_sign").isNotNull()))
        .filter(F.col("_cancel") > 0)
        .select(*[F.col(k).alias(f"_j{k}") for k in SIGN_DAY], "_cancel", "_offset")
    )


def net_copies(counted: DataFrame) -> DataFrame:
    """Typed lines that each stand for ``copies`` equal ones, with the copies left
    after reversals cancel.

    A line's copies rank after those of earlier dates and, within its date, after
    those of lines sorting before it; the first ``_cancel`` of each sign go.  Only
    lines of days that take part are ranked, the others pass straight on.
    """
    keyed = _keyed(counted.select(*LINE_COLUMNS, "copies"))
    days = _cancelling_days(keyed)
    same_day = _same(keyed, days, SIGN_DAY, "_j")
    ranked = (
        keyed.join(days, same_day)
        .withColumn("copies", F.least(F.col("_copies"), F.col("_offset") + _place() - F.col("_cancel")))
        .filter(F.col("copies") > 0)
    )
    untouched = keyed.join(days, same_day, "left_anti").withColumn("copies", F.col("_copies"))
    return untouched.select(*LINE_COLUMNS, "copies").unionByName(ranked.select(*LINE_COLUMNS, "copies"))


def net_counts(counted: DataFrame, *keys: str) -> DataFrame:
    """Copies of lines that are not negative, left after reversals cancel, as their number ``n`` per ``keys``.

    The same as summing up :func:`net_copies`, but whole lines are only needed to put
    those of a day in order.  That is done where ``counted`` has them, which should hold
    the lines of a group's day together.  What is stored and moved from there on is
    short, and only groups with a reversal are looked into.
    """
    lines = stored(
        _keyed(counted).withColumn("_place", _place()).select(*dict.fromkeys((*SIGN_DAY, *keys)), "_copies", "_place"),
        "placed-lines",
    )
    reversed_groups = lines.filter("_sign < 0").select(*[F.col(k).alias(f"_r{k}") for k in SIZED]).distinct()
    involved = stored(lines.join(reversed_groups, _same(lines, reversed_groups, SIZED, "_r"), "left_semi"), "reversed-lines")
    days = _cancelling_days(involved)
    cancelled = F.least(F.col("_copies"), F.col("_cancel") - F.col("_offset") - F.col("_place") + F.col("_copies"))
    gone = (
        involved.filter("_sign > 0")
        .join(days, _same(involved, days, SIGN_DAY, "_j"))
        .select(*keys, (-cancelled).alias("n"))
        .filter("n < 0")
    )
    billed = lines.filter(F.coalesce(F.col("_sign") > 0, F.lit(True))).select(*keys, F.col("_copies").alias("n"))
    return billed.unionByName(gone).groupBy(*keys).agg(F.sum("n").alias("n")).filter("n > 0")


def _net_days(lines: DataFrame) -> DataFrame:
    """The lines left after reversals cancel, in the columns that all lines of a group's day share."""
    keyed = _keyed(lines.select(*DAY_COLUMNS, F.lit(1).alias("copies")))
    left = F.least(F.col("_c"), F.col("_offset") + F.col("_c") - F.col("_cancel"))
    amount = F.when(F.col("_sign") < 0, -F.col("_size")).otherwise(F.col("_size"))
    days = _days(keyed).withColumns({"amount": amount, "_left": left}).filter("_left > 0")
    each = F.explode(F.array_repeat(F.lit(True), F.col("_left").cast("int"))).alias("_each")
    return days.select(*DAY_COLUMNS, each).drop("_each")


def net_reversals(lines: DataFrame, *columns: str) -> DataFrame:
    """Typed lines left after each negative line cancels one positive line of its size.

    ``columns`` are those wanted, all by default.  Where they are the same for all lines
    of a group's day, it does not matter which of these lines cancel: they are counted
    by day, and whole lines are neither put in order nor moved.
    """
    if columns and set(columns) <= set(DAY_COLUMNS):
        return _net_days(lines).select(*columns)
    return net_copies(lines.withColumn("copies", F.lit(1))).select(*(columns or LINE_COLUMNS))


def unmatched_reversals(lines: DataFrame) -> DataFrame:
    """Negative lines with no positive line of the same size left to cancel."""
    return net_reversals(lines).filter(F.col("amount") < 0)


def net_billed_by_item_month(lines: DataFrame) -> DataFrame:
    """Surviving lines and their net amount per item and billing month."""
    return (
        net_reversals(lines, "item", "txn_date", "amount")
        .groupBy("item", F.trunc("txn_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("amount").cast("decimal(18,2)").alias("amount"),
        )
    )
