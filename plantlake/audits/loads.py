"""Bronze load audits: ledger reconciliation, duplicates, late arrivals and column profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

from plantlake.functions.keys import row_fingerprint
from plantlake.functions.numbers import percent, total
from plantlake.functions.sketches import SKETCH_BITS, merge_group
from plantlake.operators.sets import union_all
from plantlake.schemas import TEXT, TIME, Sheet


def count_rows_per_file(bronze: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Count Bronze rows per ``filename`` and ``sheet_name``, as ``rows_found``."""
    row_sources = union_all(
        df.select(
            col("_source_file").alias("filename"), lit(sheet.name).alias("sheet_name")
        )
        for sheet, df in bronze.items()
    )
    return row_sources.groupBy("filename", "sheet_name").agg(
        count("*").alias("rows_found")
    )


def reconcile_ledger(ledger: DataFrame, bronze: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Compare the ledger's row counts with the actual Bronze row counts, per file and sheet."""
    logged_counts = ledger.select("filename", "sheet_name", "rows_ingested")
    status = """CASE WHEN rows_logged IS NULL THEN 'unlogged'
                     WHEN rows_found > rows_logged THEN 'surplus'
                     WHEN rows_found < rows_logged THEN 'short'
                     ELSE 'ok' END"""
    return (
        union_all([logged_counts, count_rows_per_file(bronze)])
        .groupBy("filename", "sheet_name")
        .agg(
            F.sum("rows_ingested").alias("rows_logged"),
            total("rows_found").alias("rows_found"),
        )
        .withColumn("status", expr(status))
    )


def find_duplicate_rows(bronze: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Return one row per group of exact duplicates on a table's business columns, as stored.

    Rows are compared by fingerprint, so the business columns are never shuffled.
    """
    fingerprinted = union_all(
        df.select(
            lit(sheet.table).alias("source_table"),
            row_fingerprint(*sheet.columns).alias("content"),
            "_id",
            "_source_file",
        )
        for sheet, df in bronze.items()
    )
    per_file = fingerprinted.groupBy("source_table", "content", "_source_file").agg(
        F.min("_id").alias("lowest"),
        F.max("_id").alias("highest"),
        count("*").alias("n_rows"),
    )
    per_fingerprint = per_file.groupBy("source_table", "content").agg(
        expr("min(lowest) AS first_id"),
        expr("max(highest) AS last_id"),
        expr("sum(n_rows) AS n_copies"),
        expr("count(*) AS n_files"),
        expr("min_by(_source_file, lowest) AS first_file"),
    )
    return per_fingerprint.filter("n_copies > 1").drop("content")


def measure_arrival_delay(bronze: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Return row counts and the cumulative percent loaded, per table and days from event to load.

    An incremental refresh misses late-arriving rows, so this shows how much a full refresh will
    add. Rows loaded before their event time count as on time; rows and sheets without an event
    time are excluded.
    """
    event_time_columns = {
        sheet: next(
            (name for name, sql_type in sheet.columns.items() if sql_type == TIME), None
        )
        for sheet in bronze
    }
    delays = union_all(
        bronze[sheet]
        .filter(f"{time_column} IS NOT NULL")
        .selectExpr(
            f"'{sheet.table}' AS source_table",
            f"greatest(datediff(to_date(_ingested_at), to_date({time_column})), 0) AS days_late",
        )
        for sheet, time_column in event_time_columns.items()
        if time_column
    )
    # The windows run after aggregation, on one row per (source_table, days_late).
    running_count = "sum(n_rows) OVER (PARTITION BY source_table ORDER BY days_late)"
    return (
        delays.groupBy("source_table", "days_late")
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "loaded_pct",
            percent(running_count, "sum(n_rows) OVER (PARTITION BY source_table)"),
        )
    )


def profile_columns(bronze: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Compute null, blank, padded and approximate distinct counts for each business column.

    Each table is scanned once, and only counts and fixed-size sketches are shuffled.
    """
    partial_profiles = union_all(
        _partial_profiles(df, sheet) for sheet, df in bronze.items()
    )
    values_sql = ", ".join(
        f"('{sheet.table}', '{name}')" for sheet in bronze for name in sheet.columns
    )
    all_columns_df = partial_profiles.sparkSession.sql(
        f"VALUES {values_sql} AS t (source_table, column_name)"
    )
    return (
        union_all([partial_profiles, all_columns_df])
        .groupBy("source_table", "column_name")
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_rows", "n_null", "n_blank", "n_padded")
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct"),
        )
    )


def _partial_profiles(df: DataFrame, sheet: Sheet) -> DataFrame:
    def build_stats_sql(name: str, sql_type: str) -> str:
        text = name if sql_type == TEXT else "NULL"
        return f"""struct(
            '{sheet.table}' AS source_table,
            '{name}' AS column_name,
            count(*) AS n_rows,
            count(*) - count({name}) AS n_null,
            count_if(trim({text}) = '') AS n_blank,
            count_if(trim({text}) NOT IN ('', {text})) AS n_padded,
            hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS}) AS sketch)"""

    stats_sql = ", ".join(
        build_stats_sql(name, sql_type) for name, sql_type in sheet.columns.items()
    )
    profiles = df.groupBy(merge_group()).agg(expr(f"array({stats_sql}) AS columns"))
    return profiles.select(inline("columns"))
