"""Cleaning and parsing of free text entered by operators."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

# Placeholder for a missing stop type, reason or workshop.
MISSING_PLACEHOLDER = "NON_RENSEIGNE"

# A stop counts as planned if its lowercased type contains any of these keywords.
PLANNED_STOP_KEYWORDS = ("planifi", "maintenance preventive", "changement")

# Products are formatted as "[CODE] - Label". These match the code and the prefix before the label.
PRODUCT_CODE_PATTERN = r"\[([^\]]+)\]"
PRODUCT_PREFIX_PATTERN = r"^\[[^\]]+\]\s*-\s*"


def is_not_blank(column: str) -> Column:
    """Check that the value is not null, empty or only spaces. The result is never null."""
    return expr(f"coalesce(trim({column}) <> '', false)")


def trim_columns(*columns: str) -> list[Column]:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return [expr(f"trim({name}) AS {name}") for name in columns]


def fill_missing(text: Column | str) -> Column:
    """Replace nulls with ``MISSING_PLACEHOLDER``."""
    return coalesce(text, lit(MISSING_PLACEHOLDER))


def product_code(product: Column | str) -> Column:
    """Extract and trim the contents of the first non-empty ``[...]``.

    Returns null if there is no match, and an empty string for ``[ ]``.
    """
    return trim(nullif(regexp_extract(product, PRODUCT_CODE_PATTERN, 1), lit("")))


def product_label(product: Column | str) -> Column:
    """Strip the leading ``[CODE] -`` from a product. A prefix without the dash is not removed."""
    return trim(regexp_replace(product, PRODUCT_PREFIX_PATTERN, ""))


def is_planned_stop(
    stop_type: Column | str = "type_arret",
    keywords: Sequence[str] = PLANNED_STOP_KEYWORDS,
) -> Column:
    """Check whether the lowercased stop type contains any of the keywords.

    This is the plant's established definition, with two known quirks: "Non planifié" counts as
    planned, and "Maintenance préventive" with its accent does not.
    """
    lowercased = lower(stop_type)
    matches = reduce(
        or_, (lowercased.contains(keyword) for keyword in keywords), lit(False)
    )
    return coalesce(matches, lit(False))
