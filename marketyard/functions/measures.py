"""Aggregation and arithmetic helpers shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(22,2)"


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary amount as an exact decimal; null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def coalesce_zero(measure: Column | str) -> Column:
    """Replace a null count or sum with 0."""
    return F.coalesce(measure, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double; null if `denominator` is 0 or null."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator.cast("double"), denominator)
