"""Incremental load strategies for merging a batch into a target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from plantlake.functions.times import timestamp_literal
from plantlake.session import materialize

# Fallback high-water mark for a table with no non-null timestamps.
DEFAULT_HIGH_WATER_MARK = "1900-01-01"
# Stored keys compress so well that row count, not size on disk, must decide if a broadcast is safe.
MAX_BROADCAST_KEYS = 200_000


def delete_insert(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in the batch, plus all batch rows, duplicates included."""
    unmatched_df = target_df.join(
        batch_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return unmatched_df.unionByName(batch_df).select(*target_df.columns)


def since_high_water_mark(target_df: DataFrame, time_column: str) -> Column:
    """Return a predicate for rows at or after the target's latest timestamp.

    It is false for late-arriving rows and null timestamps. The high-water mark is inlined as a
    literal to allow predicate pushdown.
    """
    high_water_mark = target_df.agg(F.max(time_column).cast("string")).first()[0]
    return isnotnull(time_column) & (
        col(time_column)
        >= timestamp_literal(high_water_mark or DEFAULT_HIGH_WATER_MARK)
    )


def filter_new_rows(
    df: DataFrame, stored_keys: DataFrame, row_id: str, max_stored_id: int | None = None
) -> DataFrame:
    """Return rows whose key is not in ``stored_keys``. The key must include an increasing ``row_id``.

    A plain anti-join would shuffle every column of the full history on each run. Rows above
    ``max_stored_id``, which is computed if not given, are known to be new without a join. For the
    remaining rows only keys are shuffled, and the few missing rows are then fetched by a semi-join.
    """
    if max_stored_id is None:
        max_stored_id = stored_keys.agg(F.max(row_id)).first()[0]
    if max_stored_id is None:
        return df
    keys = stored_keys.columns
    new_df = df.filter(col(row_id) > max_stored_id)
    overlap_df = df.filter(col(row_id) <= max_stored_id)
    overlap_keys = materialize(overlap_df.select(*keys))
    min_overlap_id = overlap_keys.agg(F.min(row_id)).first()[0]
    if min_overlap_id is None:
        return new_df
    stored_keys_in_range = stored_keys.filter(col(row_id) >= min_overlap_id)
    # Force a sort-merge join: Spark underestimates the size of a single column of a wide,
    # compressed table and would broadcast all its keys.
    missing_keys = materialize(
        overlap_keys.join(stored_keys_in_range.hint("merge"), keys, "left_anti")
    )
    n_missing = missing_keys.count()
    if n_missing == 0:
        return new_df
    if n_missing > MAX_BROADCAST_KEYS:
        missing_keys = missing_keys.hint("merge")
    return new_df.unionByName(overlap_df.join(missing_keys, keys, "left_semi"))
