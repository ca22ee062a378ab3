"""Percentages and aggregates that handle division by zero and empty input."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTES_TOTAL = "decimal(20,2)"


def percent(numerator: str, denominator: str) -> Column:
    """Return the unrounded ratio of two SQL expressions in percent; null on division by zero."""
    return expr(
        f"try_divide(100 * CAST({numerator} AS double), CAST({denominator} AS double))"
    )


def rounded_percent(numerator: str, denominator: str, precision: int = 5) -> Column:
    """Return the ratio of two integers in percent, rounded half away from zero to two decimals.

    Uses decimal division because floating point could round ties such as 1.005 either way.
    """
    ratio = f"try_divide(100 * CAST({numerator} AS decimal(19,0)), CAST({denominator} AS decimal(19,0)))"
    return expr(f"CAST({ratio} AS decimal({precision},2))")


def mean(column: str) -> Column:
    """Compute a decimal column's unrounded mean from its exact sum; null if it has no values."""
    return expr(f"try_divide(double(sum({column})), count({column}))")


def total(column: str) -> Column:
    """Return the sum of a count column, or 0 if it has no values."""
    return expr(f"coalesce(sum({column}), 0)")


def total_minutes(column: str = "duree_min") -> Column:
    """Return the exact sum of a column of minutes, or 0 if it has no values."""
    return total(column).cast(MINUTES_TOTAL)
