"""Machine downtime reports: Pareto analysis, reliability (MTTR and MTBF) and daily downtime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct, try_divide, when

from plantlake.functions.numbers import percent, total_minutes
from plantlake.functions.text import is_not_blank, is_planned_stop, fill_missing
from plantlake.functions.times import as_minutes, seconds_between
from plantlake.operators.intervals import merge_intervals, split_at_midnight
from plantlake.operators.joins import join_lookups
from plantlake.operators.ordered import (
    count_before,
    sort_for_running_aggregates,
    max_before,
    with_running_aggregates,
    sum_before,
)


def compute_pareto(stops: DataFrame, machines: DataFrame) -> DataFrame:
    """Rank each workshop's stop reasons by reported minutes and compute their cumulative share.

    Reasons are free text, so their cardinality grows with the data and a plain window won't scale.
    """
    reason_keys = ["type_arret", "motif"]
    per_machine = stops.groupBy("machine", *reason_keys).agg(
        count("*").alias("n_stops"), F.sum("duree_min").alias("duree_min")
    )
    per_reason = (
        join_lookups(
            per_machine,
            struct(*reason_keys),
            machine=machines.select("machine", "atelier"),
        )
        .groupBy(fill_missing("atelier").alias("atelier"), *reason_keys)
        .agg(F.sum("n_stops").alias("n_stops"), total_minutes().alias("total_min"))
    )
    sorted_df = sort_for_running_aggregates(
        per_reason, "atelier", desc("total_min"), *reason_keys
    )
    workshop_totals = sorted_df.groupBy("atelier").agg(
        F.sum("total_min").alias("workshop_min")
    )
    ranked_df = with_running_aggregates(
        join_lookups(sorted_df, struct(*reason_keys), atelier=workshop_totals),
        ["atelier"],
        n_above=count_before(),
        min_above=sum_before("total_min"),
    )
    return ranked_df.select(
        "atelier",
        *reason_keys,
        is_planned_stop().alias("est_planifie"),
        "n_stops",
        "total_min",
        expr("int(n_above + 1) AS reason_rank"),
        percent("total_min", "workshop_min").alias("share_pct"),
        percent("min_above + total_min", "workshop_min").alias("cumulative_pct"),
    )


def failures(stops: DataFrame) -> DataFrame:
    """Return each machine's failures, merging overlapping or adjacent unplanned stops."""
    unplanned_stops = _filter_closed_stops(stops).filter(~is_planned_stop())
    return merge_intervals(unplanned_stops, ["machine"], "date_debut", "date_fin")


def compute_reliability(stops: DataFrame) -> DataFrame:
    """Compute mean time to repair and mean time between failures per machine from timestamps."""
    duration = seconds_between("date_debut", "date_fin")
    downtime = F.sum(duration)
    n_failures = count("*")
    uptime = seconds_between("min(date_debut)", "max(date_fin)") - downtime
    return (
        failures(stops)
        .groupBy("machine")
        .agg(
            n_failures.alias("n_failures"),
            as_minutes(downtime).alias("down_min"),
            as_minutes(F.max(duration)).alias("longest_min"),
            (as_minutes(downtime) / n_failures).alias("mttr_min"),
            try_divide(as_minutes(uptime), n_failures - 1).alias("mtbf_min"),
        )
    )


def compute_daily_downtime(stops: DataFrame) -> DataFrame:
    """Compute total and unplanned downtime minutes per machine and day, counting overlaps once."""
    longest_stops = (
        _filter_closed_stops(stops)
        .groupBy("machine", "date_debut")
        .agg(
            F.max("date_fin").alias("any_end"),
            F.max(when(~is_planned_stop(), col("date_fin"))).alias("unplanned_end"),
        )
    )
    with_prior_max_ends = with_running_aggregates(
        sort_for_running_aggregates(longest_stops, "machine", "date_debut"),
        ["machine"],
        any_reach=max_before("any_end"),
        unplanned_reach=max_before("unplanned_end"),
    )
    # Keep only the part of each stop after all earlier stops have ended, to avoid double counting.
    trimmed_intervals = with_prior_max_ends.selectExpr(
        "machine",
        """stack(2, false, greatest(date_debut, any_reach), any_end,
                    true, greatest(date_debut, unplanned_reach), unplanned_end)
           AS (unplanned_only, since, until)""",
    ).filter("since < until")
    seconds = seconds_between("since", "until")
    unplanned_only = col("unplanned_only")
    return (
        split_at_midnight(trimmed_intervals, "since", "until", "jour")
        .groupBy("machine", "jour")
        .agg(
            as_minutes(F.sum(when(~unplanned_only, seconds))).alias("down_min"),
            as_minutes(F.sum(when(unplanned_only, seconds).otherwise(0))).alias(
                "unplanned_min"
            ),
        )
    )


def _filter_closed_stops(stops: DataFrame) -> DataFrame:
    return stops.filter(is_not_blank("machine")).filter("date_fin IS NOT NULL")
