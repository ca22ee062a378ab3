"""Named audit queries over an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantlake.audits import facts, loads, orders
from plantlake.functions.text import trim_columns
from plantlake.models.star import build_star_schema
from plantlake.operators.sets import union_all
from plantlake.plans.gold import FACTS
from plantlake.plans.two_loads import run_full_then_incremental_load
from plantlake.quality.rules import build_standard_rules
from plantlake.quality.verdicts import is_rejected
from plantlake.runs import DEFAULT_CUTOFF, DEFAULT_RUN, Run
from plantlake.schemas import ORDERS
from plantlake.sources.extract import Extract


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with Bronze to find double-loaded, unlogged or incomplete sheets."""
    extract = Extract(spark, data_dir)
    return loads.reconcile_ledger(extract.ledger(), extract.bronze_tables())


def repeated_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate Bronze rows caused by overlapping exports or retried loads."""
    return loads.find_duplicate_rows(Extract(spark, data_dir).bronze_tables())


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from event to Bronze ingestion, to help schedule full refreshes."""
    return loads.measure_arrival_delay(Extract(spark, data_dir).bronze_tables())


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column to show where new quality rules are needed."""
    return loads.profile_columns(Extract(spark, data_dir).bronze_tables())


def unresolved_fact_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find fact rows with a null machine, product, reason or day key."""
    star = build_star_schema(spark, data_dir, run)
    return union_all(
        facts.find_unresolved_keys(star[name], name, FACTS[name].key) for name in FACTS
    )


def incremental_drift(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Find fact keys that an incremental load after the cutoff misses or leaves stale."""
    star = build_star_schema(spark, data_dir, run)
    incremental_facts = run_full_then_incremental_load(
        spark, data_dir, run, cutoff, list(FACTS)
    )
    return union_all(
        facts.find_incremental_drift(df, star[name], name, FACTS[name].key)
        for name, df in zip(FACTS, incremental_facts)
    )


def orphan_orders(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find missing orders referenced by stops, scrap, readings or reports, with the cause."""
    star = build_star_schema(spark, data_dir, run)
    is_valid = ~is_rejected(build_standard_rules(run.now)[ORDERS])
    snapshots = Extract(spark, data_dir).bronze(ORDERS)
    return orders.find_orphan_orders(
        snapshots.select(*trim_columns("code_of"), is_valid.alias("is_valid")),
        star.stg_arrets,
        star.stg_rebuts,
        star.stg_cadences,
        star.progress_reports,
    )


def order_reconciliation(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Reconcile each order's produced and scrapped quantities with the other sheets."""
    star = build_star_schema(spark, data_dir, run)
    return orders.reconcile_quantities(
        star.stg_realisations, star.stg_rebuts, star.stg_cadences, star.progress_reports
    )


def progress_total_audit(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Recompute running totals from progress reports to detect counter drift or resets."""
    return orders.audit_counters(
        build_star_schema(spark, data_dir, run).progress_reports
    )


def product_label_history(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List each product code's labels over time, to resolve codes that duplicate warehouse rows."""
    return orders.build_label_history(
        build_star_schema(spark, data_dir, run).stg_realisations
    )


def stop_order_attribution(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find the order running when each stop began, to detect stops booked to the wrong order."""
    star = build_star_schema(spark, data_dir, run, compute_once=["stg_realisations"])
    return orders.attribute_stops(star.stg_arrets, star.stg_realisations)


def double_booked_orders(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find orders that start on a busy machine, which suggests a wrong timestamp or machine."""
    return orders.find_overlapping_orders(
        build_star_schema(spark, data_dir, run).stg_realisations
    )


def repeat_inflation(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Measure how much overlapping exports inflate each order's downtime and scrap features."""
    star = build_star_schema(spark, data_dir, run)
    return orders.repeat_inflation(star.stg_arrets, star.stg_rebuts)
