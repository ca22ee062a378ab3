"""The Gold job: build the star schema and the feature table from the validated tables.

Dimensions and features are always rebuilt. Facts are either rebuilt or merged: an incremental
refresh upserts the rows at or after the high-water mark. That misses late-arriving rows, so
schedule a full refresh too; :mod:`plantlake.audits.facts` reports the drift.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from plantlake.functions.literals import quoted
from plantlake.models import constraints, facts, staging
from plantlake.models.star import LAYERS, MARTS, StarSchema
from plantlake.operators.merges import delete_insert, since_high_water_mark
from plantlake.operators.sets import union_all
from plantlake.schemas import READINGS, SCRAP, STOPS
from plantlake.session import run_concurrently, materialize
from plantlake.sources.folders import Folder
from plantlake.sources.tables import VersionedTable, empty_relation_sql
from plantlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshMode(Enum):
    FULL = "full"
    INCREMENTAL = "incremental"


@dataclass(frozen=True)
class FactSpec:
    """A fact table's key column, and the event-time column used to partition it.

    If a key's event time can change between loads, a merge must search every month partition for
    its existing rows.
    """

    key: str
    time: str
    time_can_change: bool = False


FACTS = {
    "fact_production": FactSpec("production_key", "date_debut", time_can_change=True),
    "fact_arrets": FactSpec("arret_key", "date_debut"),
    "fact_rebuts": FactSpec("rebut_key", "date_saisie"),
}

# Plain projections of a validated table. Materializing them would only duplicate its data.
VIEWS = {
    "stg_arrets": (STOPS, staging.STOP_COLUMNS),
    "stg_cadences": (READINGS, staging.READING_COLUMNS),
    "stg_rebuts": (SCRAP, staging.SCRAP_COLUMNS),
}

PUBLISHED_NAMES = {f"{layer}.{model}": model for model, layer in LAYERS.items()}


class ConstraintError(RuntimeError):
    """Raised when a constraint check fails and ``stop_on_failed_check`` is set."""


def refresh_gold(
    warehouse: Warehouse,
    mode: RefreshMode = RefreshMode.INCREMENTAL,
    stop_on_failed_check: bool = False,
) -> DataFrame:
    """Build and publish the 13 models, and return the stored report of their 18 checks.

    Each model is also registered as a temp view of the same name. Dimensions are checked before any
    fact is written. Failed checks are logged, or abort the build if ``stop_on_failed_check`` is set.
    """

    def publish(model: str, df: DataFrame) -> DataFrame:
        if model == "fact_arrets" and mode is RefreshMode.FULL:
            published = _rebuild_stop_fact(warehouse, star.stg_arrets)
        else:
            published = store_model(warehouse, model, df, mode)
        published.createOrReplaceTempView(model)
        return published

    star = StarSchema(lambda sheet: warehouse.validated(sheet).read(), publish)

    def build_models(*models: str) -> None:
        run_concurrently(
            warehouse.spark, [partial(getattr, star, model) for model in models]
        )

    def run_checks(report_name: str, checks: Sequence[constraints.Check]) -> DataFrame:
        results = warehouse.table("reports", report_name).replace(
            constraints.report(star, checks)
        )
        failures = [
            f"{row.model}.{row.column_name} fails {row.check_kind} {row.failures} times"
            for row in results.filter("should_error").collect()
        ]
        if failures and stop_on_failed_check:
            raise ConstraintError("; ".join(failures))
        for failure in failures:
            log.warning(failure)
        return results

    build_models("stg_realisations", *VIEWS)
    build_models(
        "int_production_cadence",
        "dim_machine",
        "dim_produit",
        "dim_motif_arret",
        "dim_temps",
    )
    input_results = run_checks("input_constraints", constraints.INPUT_CHECKS)
    build_models(*FACTS)
    check_facts = partial(run_checks, "fact_constraints", constraints.FACT_CHECKS)
    build_features = partial(build_models, "production_features")
    fact_results, _ = run_concurrently(warehouse.spark, [check_facts, build_features])
    register_catalog_views(warehouse)
    return input_results.unionByName(fact_results).orderBy(
        "model", "column_name", "check_kind"
    )


def store_model(
    warehouse: Warehouse,
    model: str,
    df: DataFrame,
    mode: RefreshMode = RefreshMode.FULL,
) -> DataFrame:
    """Overwrite or merge a model's table, and return its contents. Views are returned unchanged."""
    if model in VIEWS:
        return df
    table = get_model_table(warehouse, model)
    if model not in FACTS:
        return table.replace(df)
    spec = FACTS[model]
    df_with_month = _with_month(df, spec)
    if mode is RefreshMode.INCREMENTAL and table.exists():
        _merge_fact(table, df_with_month, spec)
        return table.read().drop("month")
    return table.replace(_rebalance_by_month(df_with_month)).drop("month")


def read_model(warehouse: Warehouse, model: str) -> DataFrame:
    """Read a published model. Works from any Spark session."""
    if model in VIEWS:
        return StarSchema(lambda sheet: warehouse.validated(sheet).read())[model]
    return get_model_table(warehouse, model).read().drop("month")


def read_published(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a model by its published name, such as ``gold.dim_machine``. No catalog is required."""
    return read_model(warehouse, PUBLISHED_NAMES[name])


def register_catalog_views(warehouse: Warehouse) -> None:
    """Register a view over each model's current files, if the warehouse has a catalog prefix.

    The views are permanent. A metastore makes them available to every SQL user; without one, a
    reader calls this once, and they last for the lifetime of its Spark application.
    """
    spark = warehouse.spark
    prefix = warehouse.catalog_prefix
    if prefix is None:
        return
    for model, layer in LAYERS.items():
        if model in VIEWS or get_model_table(warehouse, model).exists():
            # Use an empty folder, so that dropping the schema cannot delete any data.
            location = quoted((warehouse.root / "_catalog" / layer).uri)
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION {location}"
            )
            view_sql = _build_view_sql(warehouse, model)
            spark.sql(f"CREATE OR REPLACE VIEW {prefix}{layer}.{model} AS {view_sql}")


def get_published_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count per published name and, for marts, the count across all retained files."""

    def count_rows(name: str, model: str) -> DataFrame:
        n_stored = None
        if model in MARTS:
            folder = get_model_table(warehouse, model).folder
            n_stored = warehouse.spark.read.parquet(
                folder.path, recursiveFileLookup=True
            ).count()
        return read_published(warehouse, name).select(
            lit(model).alias("model"),
            lit(name).alias("published_name"),
            count("*").alias("row_count"),
            lit(n_stored).cast("bigint").alias("rows_stored"),
        )

    count_tasks = [
        partial(count_rows, name, model) for name, model in PUBLISHED_NAMES.items()
    ]
    return union_all(run_concurrently(warehouse.spark, count_tasks))


def get_model_table(warehouse: Warehouse, model: str) -> VersionedTable:
    """Return the table that stores a materialized (non-view) model."""
    return warehouse.table(
        LAYERS[model], model, partition_by=["month"] if model in FACTS else []
    )


def get_model_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the layer and row count of each published model."""
    published = run_concurrently(
        warehouse.spark, [partial(read_model, warehouse, m) for m in LAYERS]
    )
    return union_all(
        df.selectExpr(
            f"'{model}' AS model", f"'{layer}' AS layer", "count(*) AS row_count"
        )
        for df, (model, layer) in zip(published, LAYERS.items())
    )


def _merge_fact(table: VersionedTable, df: DataFrame, spec: FactSpec) -> None:
    """Upsert rows at or after the high-water mark, rewriting only the affected month partitions."""
    existing = table.read()
    latest_partition = existing.filter(
        col("month") == max(map(int, table.partition_values()))
    )
    is_recent = since_high_water_mark(latest_partition, spec.time)
    batch = materialize(df.filter(is_recent))
    # If event times are immutable, only recent rows can be replaced; copy the rest without a shuffle.
    is_replaceable = lit(True) if spec.time_can_change else is_recent

    months = batch.select("month")
    if spec.time_can_change:
        months = months.union(
            existing.join(batch, spec.key, "left_semi").select("month")
        )
    affected_months = months.distinct().collect()
    affected_df = existing.filter(
        col("month").isin([row.month for row in affected_months])
    )
    merged = delete_insert(affected_df.filter(is_replaceable), batch, [spec.key])
    rewritten = affected_df.filter(~is_replaceable).unionByName(
        _rebalance_by_month(merged)
    )
    table.replace_partitions(rewritten, cleared=affected_months)


def _rebuild_stop_fact(warehouse: Warehouse, staged_stops: DataFrame) -> DataFrame:
    """Rebuild the stop fact, shuffling before adding the keys, which make up most of its size."""
    table = get_model_table(warehouse, "fact_arrets")
    spec = FACTS["fact_arrets"]
    fact_df = facts.build_stop_fact(
        _rebalance_by_month(_with_month(staged_stops, spec))
    )
    return table.replace(_with_month(fact_df, spec)).drop("month")


def _with_month(df: DataFrame, spec: FactSpec) -> DataFrame:
    month = expr(f"coalesce(year({spec.time}) * 100 + month({spec.time}), 0)")
    return df.withColumn("month", month)


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance so AQE sizes the output files; otherwise every task writes one file per month."""
    return df.hint("rebalance", "month")


def _build_view_sql(warehouse: Warehouse, model: str) -> str:
    def build_parquet_relation(table_folder: Folder, folders: Sequence[Folder]) -> str:
        relative_paths = (
            folder.path.removeprefix(f"{table_folder.path}/") for folder in folders
        )
        absolute_folder = table_folder.parent / table_folder.name
        return f"parquet.`{absolute_folder.any_of(relative_paths).path}`"

    if model not in VIEWS:
        table = get_model_table(warehouse, model)
        return f"SELECT * FROM {build_parquet_relation(table.folder, table.current_folders())}"
    sheet, columns = VIEWS[model]
    table = warehouse.validated(sheet)
    folders = [batch.folder for batch in table.batches()]
    source = (
        build_parquet_relation(table.folder, folders)
        if folders
        else f"({empty_relation_sql(table.schema)})"
    )
    return f"SELECT {', '.join(columns)} FROM {source}"
