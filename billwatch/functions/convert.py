"""Conversions from export text to typed values.

The exports hold numbers, dates and money as text.  These helpers turn that
text into typed columns with Spark's own casts, so that a bad value becomes
a sentinel, a null or a job failure exactly as each rule asks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwatch import rules

ColumnOrName = Column | str
DATE_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_id(c: ColumnOrName, missing: int = -1) -> Column:
    """Read identifier text as a whole number, or ``missing`` when it is not one.

    The text is trimmed of white space and read as a decimal number (sign,
    fraction and exponent allowed), then truncated toward zero: ``' 42 '``,
    ``'42.0'`` and ``'42.7'`` all give 42.  Null, empty or non-numeric text
    such as ``'VOID'`` or ``'123D'`` gives ``missing``.  Going through a
    decimal rather than a double keeps every digit and rejects the ``D``/``F``
    suffixes a double cast would accept.
    """
    text = F.btrim(_col(c).cast("string"), F.lit(rules.WHITESPACE))
    number = text.try_cast("decimal(38,18)").try_cast("bigint")
    return F.coalesce(number, F.lit(missing).cast("bigint"))


def to_money(c: ColumnOrName) -> Column:
    """Money text as ``decimal(12,2)``; null when empty or not a number."""
    text = F.btrim(_col(c), F.lit(rules.WHITESPACE))
    return text.try_cast("decimal(12,2)")


def parse_date_lenient(c: ColumnOrName, pattern: str = rules.DATE_PATTERN) -> Column:
    """Day/month/year text as a date; null when the text is not a valid date.

    Day and month have one or two digits; a pattern alone would also read
    ``001/3/2024``.
    """
    text = _col(c)
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, pattern))


def parse_date_strict(
    c: ColumnOrName, name: str = "date", pattern: str = rules.DATE_PATTERN
) -> Column:
    """Day/month/year text as a date; null stays null, any other bad text fails the job.

    The failure is raised inside the executor that meets the value, with the
    offending text in the message, so a bad export cannot pass silently.
    """
    text = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"invalid {name} text: '"), text, F.lit("'")))
    return F.coalesce(parse_date_lenient(text, pattern), F.when(text.isNotNull(), failure.cast("date")))


def null_tokens_to_null(
    c: ColumnOrName, tokens: Iterable[str] = rules.AUDIT_NULL_TOKENS
) -> Column:
    """Null out the field texts a CSV export uses for 'no value'."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def render_date(c: ColumnOrName, pattern: str = rules.REPORT_DATE_PATTERN) -> Column:
    """A date as day/month/year text, the form staff sort and read reports in."""
    return F.date_format(_col(c), pattern)
