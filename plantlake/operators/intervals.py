"""Merge and query time intervals without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, desc, explode, expr, struct

from plantlake.operators.joins import join_lookups
from plantlake.operators.ordered import (
    count_before,
    sort_for_running_aggregates,
    max_before,
    with_running_aggregates,
    sum_before,
)
from plantlake.session import materialize


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. Returns the keys, ``start`` and ``end``."""
    longest_per_start = df.groupBy(*keys, start).agg(F.max(end).alias(end))
    running_max_df = with_running_aggregates(
        sort_for_running_aggregates(longest_per_start, *keys, start),
        keys,
        _reach=max_before(end),
    )
    # Drop intervals contained in an earlier one, as they neither start nor extend a merged interval.
    extending_intervals = running_max_df.filter(
        f"_reach IS NULL OR {end} > _reach"
    ).withColumn(
        "_opens", expr(f"CASE WHEN _reach IS NULL OR {start} > _reach THEN {start} END")
    )
    return (
        with_running_aggregates(extending_intervals, keys, _opened=max_before("_opens"))
        .groupBy(*keys, coalesce("_opens", "_opened").alias(start))
        .agg(F.max(end).alias(end))
    )


def split_at_midnight(df: DataFrame, start: str, end: str, day: str) -> DataFrame:
    """Split half-open intervals into one segment per calendar day, dropping empty segments."""
    days = expr(f"explode(sequence(to_date({start}), to_date({end})))")
    clipped_bounds = {
        start: expr(f"greatest({start}, CAST({day} AS timestamp_ntz))"),
        end: expr(f"least({end}, CAST({day} + 1 AS timestamp_ntz))"),
    }
    return (
        df.withColumn(day, days).withColumns(clipped_bounds).filter(f"{start} < {end}")
    )


def build_open_interval_timeline(
    intervals: DataFrame, key: str, start: str, end: str, label: str
) -> DataFrame:
    """Build a per-key timeline of the half-open intervals active after each start and end event.

    Returns ``key``, ``changed_at``, ``step`` (which orders events with the same timestamp),
    ``n_open`` and ``newest``: the label of the most recently started active interval, with ties
    broken by smallest label. Labels must be unique within a key. An as-of join against the result
    gives point-in-time lookups at a cost that does not depend on how many intervals overlap.
    """
    events = intervals.filter(f"{start} < {end}").selectExpr(
        key,
        f"{label} AS label",
        f"stack(2, {start}, 1, {end}, -1) AS (changed_at, delta)",
    )
    sorted_events = sort_for_running_aggregates(
        events, key, "changed_at", "delta", desc("label")
    )
    running_counts = with_running_aggregates(
        sorted_events, [key], earlier=count_before(), were_open=sum_before("delta")
    )
    steps = materialize(
        running_counts.selectExpr(
            *events.columns, "earlier + 1 AS step", "were_open + delta AS n_open"
        )
    )
    return steps.join(
        _find_latest_open_after_close(steps, key), [key, "step"], "left"
    ).selectExpr(
        key, "changed_at", "step", "n_open", "if(delta = 1, label, uncovered) AS newest"
    )


def _find_latest_open_after_close(steps: DataFrame, key: str) -> DataFrame:
    """Find the most recently started interval still active after each end event, if any.

    As in a segment tree, each interval's range of steps is covered by aligned blocks of 1, 2, 4,
    ... steps, at most two of each size. Each block stores only its most recently started interval,
    and each step looks up the one block of each size that contains it.
    """
    step_ranges = steps.groupBy(key, "label").agg(
        F.min("step").alias("lo"), F.max("step").alias("hi")
    )
    blocks = (
        _explode_block_sizes(step_ranges, up_to="hi - lo")
        .selectExpr("*", "(lo + size - 1) div size AS head", "hi div size - 1 AS tail")
        .filter("head <= tail")
        .withColumn("number", explode(array("head", "tail")))
        .groupBy(struct(key, "size", "number").alias("block"))
        .agg(F.max(struct("lo", "label")).alias("best"))
    )
    probes = _explode_block_sizes(
        steps.filter("delta = -1 AND n_open > 0"), up_to="step"
    ).selectExpr(key, "step", f"struct({key}, size, step div size AS number) AS block")
    return (
        join_lookups(probes, "step", block=blocks)
        .groupBy(key, "step")
        .agg(F.max("best")["label"].alias("uncovered"))
    )


def _explode_block_sizes(df: DataFrame, up_to: str) -> DataFrame:
    """Explode each row into one row per power of two (``size``) that does not exceed ``up_to``."""
    levels = expr(f"explode(sequence(0, length(bin({up_to})) - 1))")
    return df.withColumn("level", levels).withColumn(
        "size", expr("shiftleft(1L, level)")
    )
