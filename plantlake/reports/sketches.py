"""Approximate aggregations of the stop log. Each takes one scan and shuffles only small sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
    to_date,
)

from plantlake.functions.sketches import SKETCH_BITS, merge_group
from plantlake.functions.times import month_start

# The relative rank error of an estimated quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Counters tracked and candidates returned by a sketch, per potential heavy hitter.
# Each limit adds an estimation error of at most a tenth of the heavy-hitter threshold.
COUNTERS_PER_HEAVY_HITTER = 30
CANDIDATES_PER_HEAVY_HITTER = 10


def estimate_duration_quantiles(stops: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 stop minutes per type and month, along with the exact maximum."""
    quantiles = percentile_approx("duree_min", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        stops.filter("duree_min IS NOT NULL")
        .groupBy("type_arret", month_start("date_debut").alias("month_start"))
        .agg(
            count("*").alias("n_stops"),
            quantiles.alias("quantiles"),
            F.max("duree_min").alias("max_min"),
        )
        .selectExpr(
            "type_arret",
            "month_start",
            "n_stops",
            "quantiles[0] AS p50_min",
            "quantiles[1] AS p90_min",
            "quantiles[2] AS p99_min",
            "max_min",
        )
    )


def estimate_distinct_per_period(stops: DataFrame) -> DataFrame:
    """Estimate distinct orders and machines with stops per day, week and month, and overall.

    HyperLogLog sketches are built once at daily grain, then merged for longer periods.
    """
    daily_sketches = stops.groupBy(to_date("date_debut").alias("day")).agg(
        count("*").alias("n_stops"),
        hll_sketch_agg("code_of", SKETCH_BITS).alias("orders"),
        hll_sketch_agg(expr("nullif(machine, '')"), SKETCH_BITS).alias("machines"),
    )
    periods = """stack(4, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'),
                          'all', NULL) AS (grain, period)"""
    return (
        daily_sketches.selectExpr("*", periods)
        .groupBy("grain", "period")
        .agg(
            expr("coalesce(period, min(day)) AS period_start"),
            expr("sum(n_stops) AS n_stops"),
            expr("hll_sketch_estimate(hll_union_agg(orders)) AS n_orders"),
            expr("hll_sketch_estimate(hll_union_agg(machines)) AS n_machines"),
        )
        .drop("period")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's non-empty values that occur in at least ``min_share`` of the rows.

    The cutoff is 75% of ``min_share``, so sketch error causes no false negatives above
    ``min_share`` and no false positives below half of it.
    """
    top_k_args = f"{round(CANDIDATES_PER_HEAVY_HITTER / min_share)}, {round(COUNTERS_PER_HEAVY_HITTER / min_share)}"
    sketches = ", ".join(
        f"'{name}', approx_top_k({name}, {top_k_args})" for name in columns
    )
    candidates = (
        df.groupBy(merge_group())
        .agg(count("*").alias("n_rows"), expr(f"map({sketches}) AS leaders"))
        .selectExpr("n_rows", "explode(leaders) AS (column_name, items)")
        .selectExpr(
            "n_rows", "column_name", "posexplode_outer(items) AS (place, leader)"
        )
    )
    return (
        candidates.groupBy("column_name", col("leader.item").alias("key_value"))
        .agg(
            expr("sum(leader.count) AS n_estimate"),
            expr("sum(n_rows) FILTER (WHERE coalesce(place, 0) = 0) AS n_total"),
        )
        .withColumn("n_total", expr("sum(n_total) OVER (PARTITION BY column_name)"))
        .filter(f"key_value <> '' AND n_estimate >= {0.75 * min_share} * n_total")
    )
