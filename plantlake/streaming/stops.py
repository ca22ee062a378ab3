"""Live tables built from the machine stop stream: distinct stops, shift totals and bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
    window,
)

from plantlake.functions.numbers import total_minutes
from plantlake.functions.text import is_not_blank
from plantlake.models.features import count_long_stops
from plantlake.models.star import StarSchema
from plantlake.operators.sets import union_all
from plantlake.runs import Run
from plantlake.sources.warehouse import Warehouse
from plantlake.streaming.intake import valid_arrivals
from plantlake.streaming.sinks import (
    DeduplicatedTable,
    KeyedTable,
    process_available,
    collect_distinct_days,
)

# Shifts start at 06:00, 14:00 and 22:00.
SHIFT_LENGTH = "8 hours"
FIRST_SHIFT_START = "6 hours"

# Maximum gap (inclusive) between the start times of consecutive stops in a burst.
BURST_GAP = "30 minutes"
BURST_MIN_STOPS = 3


def get_distinct_stops_table(warehouse: Warehouse) -> DeduplicatedTable:
    """Return the table of stops deduplicated across exports."""
    schema = (
        "code_of string, machine string, type_arret string, motif string, "
        "date_debut timestamp_ntz, date_fin timestamp_ntz, duree_min decimal(10,2)"
    )
    return DeduplicatedTable(
        warehouse.root / "live/distinct_stops", schema, "date_debut"
    )


def update_distinct_stops(warehouse: Warehouse, run: Run) -> None:
    """Append new stops, skipping duplicates."""
    table = get_distinct_stops_table(warehouse)
    with valid_arrivals(warehouse, run, table.checkpoint) as streams:
        process_available(streams.stg_arrets, table.add_unseen, table.checkpoint)


def get_shift_downtime_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of stop counts and downtime minutes per machine and shift."""
    schema = (
        "machine string, window_start timestamp_ntz, window_end timestamp_ntz, n_stops bigint, "
        "n_long_stops bigint, stop_min decimal(20,2)"
    )
    return KeyedTable(
        warehouse.root / "live/shift_downtime", schema, ["machine", "window_start"]
    )


def update_shift_downtime(warehouse: Warehouse, run: Run) -> None:
    """Aggregate new stops by the shift they started in. Late-arriving stops update past shifts."""
    table = get_shift_downtime_table(warehouse)
    with valid_arrivals(warehouse, run, table.checkpoint) as streams:
        totals_df = (
            _filter_stops_with_machine(streams)
            .groupBy(
                "machine",
                window("date_debut", SHIFT_LENGTH, startTime=FIRST_SHIFT_START),
            )
            .agg(
                count("*").alias("n_stops"),
                count_long_stops().alias("n_long_stops"),
                total_minutes().alias("stop_min"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        table.follow(totals_df.drop("window"))


def bursts(warehouse: Warehouse, min_stops: int = BURST_MIN_STOPS) -> DataFrame:
    """Return each machine's sessions of at least ``min_stops`` closely spaced stops."""
    sessions_df = (
        _get_stop_sessions_table(warehouse)
        .read()
        .filter("day = date(first_start)")
        .drop("day")
    )
    return sessions_df.filter(col("n_stops") >= min_stops)


def update_bursts(warehouse: Warehouse, run: Run) -> None:
    """Merge new stops into the stored sessions. A late stop may extend a session or merge two.

    Without a watermark, Spark's session windows can only emit their full state, so the sessions
    stored under each batch's days are read back and merged with the batch instead.
    """
    table = _get_stop_sessions_table(warehouse)
    gap = expr(f"INTERVAL {BURST_GAP}")
    session_days = sequence(
        to_date(col("first_start") - gap), to_date(col("last_start") + gap)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := collect_distinct_days(
            batch_df.selectExpr("date(date_debut) AS day")
        ):
            changes_df = _compute_session_changes(
                batch_df, table.read(days).drop("day").distinct(), gap
            )
            table.upsert(changes_df.withColumn("day", explode(session_days)), batch_id)

    with valid_arrivals(warehouse, run, table.checkpoint) as streams:
        process_available(
            _filter_stops_with_machine(streams), merge_batch, table.checkpoint
        )


def _compute_session_changes(
    stops_df: DataFrame, stored_df: DataFrame, gap: Column
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for sessions merged into another."""
    # Stops in the same gap-length tumbling window always share a session. There are at most 48 such
    # buckets and 48 stored sessions per machine and day, which bounds the window partitions below
    # regardless of how many stops a machine has.
    buckets_df = stops_df.groupBy("machine", window("date_debut", BURST_GAP)).agg(
        F.min("date_debut").alias("first_start"),
        F.max("date_debut").alias("last_start"),
        count("*").alias("n_stops"),
        total_minutes().alias("stop_min"),
        lit(True).alias("is_new"),
    )
    intervals_df = union_all(
        [buckets_df.drop("window"), stored_df.withColumn("is_new", lit(False))]
    )

    by_start = Window.partitionBy("machine").orderBy("first_start", "is_new")
    cutoff = (
        F.max("last_start").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    session_start = when(
        coalesce(col("first_start") > cutoff, lit(True)), col("first_start")
    )
    sessionized_df = intervals_df.withColumn("opens", session_start).withColumn(
        "run", F.max("opens").over(by_start)
    )

    merged_df = sessionized_df.groupBy("machine", col("run").alias("first_start")).agg(
        F.max("last_start").alias("last_start"),
        F.sum("n_stops").alias("n_stops"),
        total_minutes("stop_min").alias("stop_min"),
        bool_or("is_new").alias("is_new"),
    )
    tombstones_df = sessionized_df.filter(
        "NOT is_new AND first_start <> run"
    ).selectExpr(
        "machine",
        "first_start",
        "last_start",
        "n_stops",
        "stop_min",
        "true AS is_deleted",
    )
    return union_all([merged_df.filter("is_new").drop("is_new"), tombstones_df])


def _get_stop_sessions_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of all stop sessions, including short ones that may become bursts.

    Each session is stored in every day partition where a stop could extend it. Sessions only grow,
    so a new version replaces all copies of the old one.
    """
    schema = (
        "machine string, first_start timestamp_ntz, last_start timestamp_ntz, n_stops bigint, "
        "stop_min decimal(20,2), day date"
    )
    return KeyedTable(
        warehouse.root / "live/stop_runs", schema, ["machine", "first_start", "day"]
    )


def _filter_stops_with_machine(streams: StarSchema) -> DataFrame:
    return streams.stg_arrets.filter(is_not_blank("machine"))
