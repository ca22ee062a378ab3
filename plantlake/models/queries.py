"""Named queries for the Gold models and jobs. Queries that write use a temporary warehouse."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plantlake.functions.text import trim_columns
from plantlake.models import constraints, dimensions, features
from plantlake.models.star import build_star_schema
from plantlake.plans.daily import run_daily
from plantlake.plans.gold import (
    RefreshMode,
    get_model_row_counts,
    get_published_row_counts,
    read_model,
    refresh_gold,
    store_model,
)
from plantlake.plans.quality import route
from plantlake.plans.two_loads import run_full_then_incremental_load
from plantlake.quality.rules import build_standard_rules
from plantlake.runs import DEFAULT_CUTOFF, DEFAULT_RUN, Run
from plantlake.schemas import ORDERS, READINGS, SCRAP, STOPS
from plantlake.session import run_concurrently
from plantlake.sources.extract import Extract
from plantlake.sources.warehouse import Warehouse
from plantlake.upkeep.expiry import expire_unreferenced_folders

log = logging.getLogger(__name__)

# STRING maps to the database's long text type, the only one for which Derby accepts Spark's nulls.
STOP_FACT_COLUMN_TYPES = (
    "arret_key VARCHAR(32), code_of STRING, machine_key STRING, motif_key VARCHAR(32), "
    "temps_key INT, date_debut TIMESTAMP_NTZ, date_fin TIMESTAMP_NTZ, duree_min DECIMAL(10,2)"
)


def stg_realisations(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the current valid snapshot of each work order."""
    return build_star_schema(spark, data_dir, run).stg_realisations


def stg_arrets(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return valid machine stops with trimmed text."""
    return build_star_schema(spark, data_dir, run).stg_arrets


def stg_cadences(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return valid OEE readings with trimmed order codes."""
    return build_star_schema(spark, data_dir, run).stg_cadences


def stg_rebuts(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return valid scrap entries with trimmed text."""
    return build_star_schema(spark, data_dir, run).stg_rebuts


def int_production_cadence(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each work order with its product code and latest OEE reading."""
    return build_star_schema(spark, data_dir, run).int_production_cadence


def dim_machine(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Store and return the machine dimension."""
    return _build_and_store_model(spark, data_dir, run, "dim_machine")


def dim_produit(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Store and return the product dimension, and report keys that have multiple labels."""
    warehouse = Extract(spark, data_dir).new_warehouse()
    products = store_model(
        warehouse, "dim_produit", build_star_schema(spark, data_dir, run).dim_produit
    )
    report = warehouse.table("reports", "repeated_product_keys")
    duplicate_keys = report.replace(
        products.groupBy("produit_key", "code").count().filter("count > 1")
    )
    if not duplicate_keys.isEmpty():
        log.warning("some product keys are not unique; see %s", report.folder.path)
    return products


def dim_motif_arret(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Store and return the stop-reason dimension."""
    return _build_and_store_model(spark, data_dir, run, "dim_motif_arret")


def dim_temps(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Store and return the date dimension."""
    return _build_and_store_model(spark, data_dir, run, "dim_temps")


def fact_production(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Store and return the production fact table."""
    return _build_and_store_model(spark, data_dir, run, "fact_production")


def fact_arrets(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Store and return the stop fact table."""
    return _build_and_store_model(spark, data_dir, run, "fact_arrets")


def fact_rebuts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Store and return the scrap fact table."""
    return _build_and_store_model(spark, data_dir, run, "fact_rebuts")


def production_features(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Store and return the feature table: each order's duration, OEE, downtime and scrap."""
    features_df = build_star_schema(spark, data_dir, run).features_of_orders
    return store_model(
        Extract(spark, data_dir).new_warehouse(), "production_features", features_df
    )


def order_losses(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return downtime and scrap totals per order code, including codes not in the feature table."""
    star = build_star_schema(spark, data_dir, run)
    return features.aggregate_order_losses(star.stg_arrets, star.stg_rebuts)


def reason_lookup_unvalidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason for every Bronze stop, valid or not, with a placeholder for nulls."""
    stops = Extract(spark, data_dir).bronze(STOPS)
    reasons = stops.select(
        col("_id").alias("source_id"), *trim_columns("type_arret", "motif")
    )
    return dimensions.with_stop_reason(reasons)


def fact_production_incremental(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the production fact table after a full load at the cutoff and one incremental load."""
    return run_full_then_incremental_load(
        spark, data_dir, run, cutoff, ["fact_production"]
    )[0]


def fact_arrets_incremental(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the stop fact table after a full load at the cutoff and one incremental load."""
    return run_full_then_incremental_load(
        spark, data_dir, run, cutoff, ["fact_arrets"]
    )[0]


def fact_rebuts_incremental(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the scrap fact table after a full load at the cutoff and one incremental load."""
    return run_full_then_incremental_load(
        spark, data_dir, run, cutoff, ["fact_rebuts"]
    )[0]


def constraint_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the failure count for each of the 18 uniqueness and not-null checks."""
    return constraints.report(
        build_star_schema(spark, data_dir, run, compute_once=["stg_realisations"])
    )


def repeated_key_values(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the keys that fail uniqueness checks, for tracing duplicate product and fact rows."""
    star = build_star_schema(spark, data_dir, run, compute_once=["stg_realisations"])
    return constraints.find_duplicate_values(star)


def gold_full_refresh(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Validate Bronze, rebuild the whole warehouse, and return each published model's row count."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    _load_silver(extract, warehouse, run, run.now)
    refresh_gold(warehouse, RefreshMode.FULL)
    return get_model_row_counts(warehouse)


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build the warehouse as of the cutoff, refresh it incrementally, and return its features."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    for loaded_before in (cutoff, None):
        _load_silver(extract, warehouse, run, loaded_before or run.now, loaded_before)
        refresh_gold(warehouse, RefreshMode.INCREMENTAL)
    return read_model(warehouse, "production_features")


def gold_shared_tables(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build Gold twice, expire the first build, and count each model's rows from a new session.

    ``row_count`` is read via the published table name; ``rows_stored`` covers all the model's files.
    """
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    for loaded_before in (cutoff, None):
        _load_silver(extract, warehouse, run, run.now, loaded_before)
        refresh_gold(warehouse, RefreshMode.FULL)
    expire_unreferenced_folders(warehouse)
    return get_published_row_counts(Warehouse(spark.newSession(), warehouse.root.path))


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the daily pipeline on the pending workbooks and return the published feature table."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    run_daily(extract.new_drop_folder().path, warehouse, run)
    return read_model(warehouse, "production_features")


def _build_and_store_model(
    spark: SparkSession, data_dir: str, run: Run, model: str
) -> DataFrame:
    warehouse = Extract(spark, data_dir).new_warehouse()
    return store_model(warehouse, model, build_star_schema(spark, data_dir, run)[model])


def _load_silver(
    extract: Extract,
    warehouse: Warehouse,
    run: Run,
    validation_time: datetime,
    loaded_before: datetime | None = None,
) -> None:
    """Validate and route the four tables that Gold reads, optionally as of ``loaded_before``."""
    rules = build_standard_rules(validation_time)
    tasks = [
        partial(
            route,
            extract.bronze(sheet, loaded_before),
            sheet,
            rules[sheet],
            warehouse,
            run,
        )
        for sheet in (ORDERS, STOPS, SCRAP, READINGS)
    ]
    run_concurrently(extract.spark, tasks)
