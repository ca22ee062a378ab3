"""Date and time helpers for plant timestamps, which have no time zone or daylight saving."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    explode,
    expr,
    extract,
    lit,
    month,
    rpad,
    sequence,
    to_date,
    trunc,
    weekofyear,
)

# Month and day names are padded to the length of the longest name ("September", "Wednesday").
NAME_WIDTH = 9


def timestamp_literal(moment: datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal.

    Passing a datetime directly to ``F.lit`` would shift it by the Python and session time zones.
    """
    return lit(str(moment)).cast("timestamp_ntz")


def seconds_between(start: str, end: str) -> Column:
    """Return seconds from ``start`` to ``end`` as an exact decimal, for order-independent sums."""
    return expr(f"CAST({end} - {start} AS decimal(20,6))")


def as_minutes(seconds: Column) -> Column:
    """Convert seconds to fractional minutes."""
    return seconds.cast("double") / 60


def minutes_between(start: str, end: str) -> Column:
    """Return fractional minutes from ``start`` to ``end``, or null if either is null."""
    return as_minutes(seconds_between(start, end))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(to_date(timestamp), "month")


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year of the date."""
    return extract(lit("YEAROFWEEK"), day)


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if either is null."""
    return explode(sequence(start, end))


def calendar_attributes(day: str) -> list[Column]:
    """Build the date dimension columns, using the ISO year but the calendar month."""
    weekday = F.weekday(day) + 1
    return [
        iso_year(day).alias("annee"),
        month(day).alias("mois"),
        rpad(date_format(day, "MMMM"), NAME_WIDTH, " ").alias("nom_mois"),
        weekofyear(day).alias("semaine"),
        weekday.alias("jour_semaine_num"),
        rpad(date_format(day, "EEEE"), NAME_WIDTH, " ").alias("jour_semaine_nom"),
        (weekday >= 6).alias("est_weekend"),
    ]
