"""Named queries that run a maintenance job on a scratch warehouse and report its effect."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from plantlake.models.star import LAYERS, MARTS
from plantlake.operators.sets import union_all
from plantlake.plans.gold import RefreshMode, read_model, refresh_gold
from plantlake.plans.quality import check_quality
from plantlake.quality.reports import summarize_by_source_file
from plantlake.quality.rules import build_standard_rules
from plantlake.runs import DEFAULT_RUN, Run
from plantlake.schemas import LEDGER_TABLE, SHEETS
from plantlake.session import run_concurrently, materialize, new_scratch_folder
from plantlake.sources.extract import Extract
from plantlake.sources.tables import AppendTable
from plantlake.sources.warehouse import Warehouse
from plantlake.upkeep.compaction import compact
from plantlake.upkeep.retraction import retract


def warehouse_compaction(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, n_loads: int = 4
) -> DataFrame:
    """Populate a warehouse in several loads, compact it, and count each table's rows and files."""
    bronze = Extract(spark, data_dir).bronze_tables()
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse").path)
    for load_no in range(n_loads):
        in_load = pmod(xxhash64("_source_file"), lit(n_loads)) == load_no
        appends = [
            partial(warehouse.bronze(s).append, bronze[s].filter(in_load))
            for s in SHEETS
        ]
        loaded = dict(zip(SHEETS, run_concurrently(spark, appends)))
        check_quality(warehouse, Run(f"{run.id}-{load_no}", run.now), bronze=loaded)

    tables = warehouse.row_tables()
    files_before = {key: _count_files(table) for key, table in tables.items()}
    compact(warehouse)
    return union_all(
        table.read().selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum(CAST({id_col} AS decimal(38,0))), 0) AS id_sum",
            f"{files_before[layer, name]}L AS files_before",
            f"{_count_files(table)}L AS files_after",
        )
        for (layer, name), table in tables.items()
        for id_col in ["source_row_id" if table is warehouse.violations else "_id"]
    )


def retract_exports(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Retract exports below the quality threshold and return table row counts before and after."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    check_quality(warehouse, run)
    refresh_gold(warehouse, RefreshMode.FULL)
    before_df = materialize(_count_table_rows(warehouse, "rows_before"))

    quality_df = summarize_by_source_file(
        extract.bronze_tables(), build_standard_rules(run.now)
    )
    retract(warehouse, quality_df.filter("below_threshold").select("_source_file"))
    return before_df.join(
        _count_table_rows(warehouse, "rows_after"), ["layer", "table_name"]
    )


def _count_files(table: AppendTable) -> int:
    return len(table.folder.glob("batch=*/*.parquet"))


def _count_table_rows(warehouse: Warehouse, count_col: str) -> DataFrame:
    tables = {key: table.read() for key, table in warehouse.row_tables().items()}
    tables["log", LEDGER_TABLE] = warehouse.ledger.read()
    tables |= {(LAYERS[model], model): read_model(warehouse, model) for model in MARTS}
    return union_all(
        df.selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS table_name", f"count(*) AS {count_col}"
        )
        for (layer, name), df in tables.items()
    )
