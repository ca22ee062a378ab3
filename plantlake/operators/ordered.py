"""Running totals, lags and as-of joins that scale to skewed keys.

A window partitioned by key sends all of a key's rows to one task, which fails on hot keys such as
the standing order or a high-volume product. Here rows are range-partitioned and sorted, so that a
large group spans many tasks, and split into slices of bounded size. The window runs within each
slice, and is combined with the partial aggregates of the group's preceding slices::

    sorted_df = sort_for_running_aggregates(reports, "code_of", "date_rapport", "source_id")
    with_running_aggregates(sorted_df, ["code_of"], produced_before=sum_before("qte_produite"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from plantlake.operators.sets import union_all
from plantlake.session import materialize

ROWS_PER_SLICE = 50_000

# Monotonically increasing in sort order, but not consecutive.
POSITION = "_position"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be computed by combining partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows, defaulting to 0 if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum of ``value`` over the group's preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def last_before(value: str, where: Column | None = None) -> RunningAggregate:
    """Take ``value`` from the group's last preceding row, or the last that satisfies ``where``."""
    entry = struct(POSITION, value)
    if where is not None:
        entry = when(where, entry)
    return RunningAggregate(entry, F.max, lambda a, b: greatest(a, b)[value])


def sort_for_running_aggregates(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort rows for :func:`with_running_aggregates`: by group keys first, then within each group.

    Rows that tie on all ``sort_cols`` stay in one task, so the last column should be unique. The
    result is materialized, which keeps positions stable even if executors are lost afterwards.
    """
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(sorted_df.withColumn(POSITION, monotonically_increasing_id()))


def with_running_aggregates(
    sorted_df: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the rows that precede each row in its group.

    ``sorted_df`` must come from :func:`sort_for_running_aggregates`, and may have been filtered or
    given more columns since. Without keys, the whole table is one group.
    """
    slice_number = expr(f"{POSITION} div {ROWS_PER_SLICE} AS number")
    sliced = sorted_df.withColumn("_slice", struct(slice_number, *keys))
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)

    partial_aggregates = sliced.groupBy("_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    group_cols = [f"_slice.{key}" for key in keys]
    preceding_slices = preceding_frame.partitionBy(*group_cols).orderBy("_slice.number")
    carry_cols = [
        aggregates[name].aggregate(name).over(preceding_slices).alias(name)
        for name in aggregates
    ]
    # Only a group that began in an earlier slice needs a carry-over: at most one per slice.
    carry_df = partial_aggregates.select(
        "_slice",
        struct(*carry_cols).alias("_carry"),
        count("*").over(preceding_slices).alias("_earlier_slices"),
    ).filter("_earlier_slices > 0")

    preceding_rows = preceding_frame.partitionBy("_slice").orderBy(POSITION)
    results = [
        agg.combine(
            agg.aggregate(agg.value).over(preceding_rows), col(f"_carry.{name}")
        )
        for name, agg in aggregates.items()
    ]
    return sliced.join(carry_df, "_slice", "left").select(
        *sorted_df.columns,
        *(result.alias(name) for name, result in zip(aggregates, results)),
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    *,
    at: str,
    row_id: str,
    since: str,
    tie_break: str,
) -> DataFrame:
    """Left-join each row to the latest ``history`` row of its key with ``since <= at``.

    Among history rows with the same timestamp, the greatest ``tie_break`` wins. Both sides are
    unioned and sorted, which avoids a many-to-many join. They may share no column but the join key.
    """
    payload = struct(*(name for name in history.columns if name != key))
    history_entries = history.dropna(subset=[key, since]).select(
        key,
        col(since).alias("_at"),
        col(tie_break).alias("_tie"),
        payload.alias("_entry"),
    )
    combined = union_all([rows.withColumn("_at", col(at)), history_entries])
    is_left_row = col("_entry").isNull()
    sorted_df = sort_for_running_aggregates(
        combined, key, "_at", is_left_row, "_tie", row_id
    )
    matched = with_running_aggregates(
        sorted_df, [key], _match=last_before("_entry", where=~is_left_row)
    )
    return matched.filter(is_left_row).select(*rows.columns, "_match.*")
