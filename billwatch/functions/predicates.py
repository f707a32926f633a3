"""Null-aware tests the audit filters with.

Spark's comparisons are three-valued: a null compared with anything is null
and the row drops out of both a filter and its complement.  The audit's rules
say where a null belongs, so each test here states it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwatch import rules

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_incentive(item: ColumnOrName = "item", code: str = rules.INCENTIVE_ITEM) -> Column:
    """True when the item text is exactly the incentive code; false for null."""
    return F.coalesce(_col(item) == F.lit(code), F.lit(False))


def is_service(item: ColumnOrName = "item", code: str = rules.INCENTIVE_ITEM) -> Column:
    """True for every item other than exactly the incentive code, null included."""
    return ~_col(item).eqNullSafe(F.lit(code))


def not_in_list(c: ColumnOrName, values: Iterable[str]) -> Column:
    """True unless the value is exactly one of ``values``; a null is never excluded."""
    values = list(values)
    if not values:
        return F.lit(True)
    return ~F.coalesce(_col(c).isin(values), F.lit(False))


def age_years(event: ColumnOrName, birth: ColumnOrName) -> Column:
    """Elapsed days from birth to the event divided by the mean Gregorian year."""
    return F.datediff(_col(event), _col(birth)) / F.lit(rules.DAYS_PER_YEAR)


def age_outside(
    age: ColumnOrName, below: float = rules.CHILD_BELOW, above: float = rules.SENIOR_ABOVE
) -> Column:
    """Age below ``below`` or above ``above``; false for a null age."""
    a = _col(age)
    return F.coalesce((a < below) | (a > above), F.lit(False))


def age_at_least_or_below(
    age: ColumnOrName, below: float = rules.CHILD_BELOW, at_least: float = rules.SENIOR_FROM
) -> Column:
    """Age below ``below`` or at least ``at_least``; false for a null age."""
    a = _col(age)
    return F.coalesce((a < below) | (a >= at_least), F.lit(False))


def age_between(
    age: ColumnOrName, low: float = rules.CHILD_BELOW, high: float = rules.SENIOR_ABOVE
) -> Column:
    """Age from ``low`` to ``high`` inclusive; false for a null age."""
    return F.coalesce(_col(age).between(low, high), F.lit(False))
