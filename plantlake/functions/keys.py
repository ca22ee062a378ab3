"""Deterministic keys derived only from row values, so they are stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, md5

# Separates the parts of a composite key before hashing.
KEY_SEPARATOR = "||"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 of the columns as strings. Nulls become empty and keep their separator."""
    parts = [expr(f"coalesce(CAST({name} AS string), '')") for name in columns]
    return md5(concat_ws(KEY_SEPARATOR, *parts))


def row_fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of the column values, the same width as a surrogate key.

    Spark's hash skips nulls, so each column's null flag is hashed as well.
    """
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return expr(
        f"struct(xxhash64(1, {hash_inputs}) AS high, xxhash64(2, {hash_inputs}) AS low)"
    )


def day_key(time_column: str) -> Column:
    """Convert a date or timestamp to an integer ``yyyyMMdd`` key."""
    return expr(
        f"year({time_column}) * 10000 + month({time_column}) * 100 + day({time_column})"
    )
