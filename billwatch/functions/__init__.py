"""Column expressions: number and date conversion, ages and null-safe tests.

Every function returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so the work stays inside generated code.
"""

from billwatch.functions.convert import (
    to_id,
    to_money,
    parse_date_strict,
    parse_date_lenient,
    null_tokens_to_null,
    render_date,
)
from billwatch.functions.predicates import (
    is_incentive,
    is_service,
    not_in_list,
    age_years,
    age_outside,
    age_between,
    age_at_least_or_below,
)

__all__ = [
    "to_id",
    "to_money",
    "parse_date_strict",
    "parse_date_lenient",
    "null_tokens_to_null",
    "render_date",
    "is_incentive",
    "is_service",
    "not_in_list",
    "age_years",
    "age_outside",
    "age_between",
    "age_at_least_or_below",
]
