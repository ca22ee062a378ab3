"""Unions and deduplication by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the row that is greatest by ``sort_cols``. Nulls sort lowest.

    This uses an aggregate rather than a window, so each task shuffles one row per key, and it
    also works on streams. ``aggregates`` adds columns computed over all of the key's rows.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*sort_cols)).alias("_latest"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    output_cols = [name if name in keys else f"_latest.{name}" for name in rows.columns]
    return latest.select(*output_cols, *aggregates)
