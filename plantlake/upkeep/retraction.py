"""Retract exports that were loaded in error."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from plantlake.operators.joins import join_lookups
from plantlake.operators.sets import union_all
from plantlake.plans.gold import RefreshMode, refresh_gold
from plantlake.plans.ingest import finish_pending_loads
from plantlake.schemas import SHEETS
from plantlake.session import run_concurrently, materialize
from plantlake.sources.folders import Folder
from plantlake.sources.followers import list_consumer_offsets
from plantlake.sources.tables import AppendTable
from plantlake.sources.warehouse import Warehouse
from plantlake.upkeep.expiry import expire_unreferenced_folders


def retract(warehouse: Warehouse, filenames_df: DataFrame) -> list[Folder]:
    """Delete the given exports' rows from Bronze, Silver, the violation log and the ledger.

    ``filenames_df`` has one column of file names, which are matched exactly. Only affected batches
    are rewritten; history is copied on write, never modified. Gold is then rebuilt, and the exports
    can be reloaded. Past run statistics and live tables still include the retracted rows.
    If interrupted, call it again. Returns the result of :func:`expire_unreferenced_folders`.
    """
    finish_pending_loads(warehouse)
    file_keys_df = _build_retraction_keys(filenames_df)
    source_file = col("_source_file")

    # Delete violations first, because they are looked up through their Bronze rows.
    row_ids_df = union_all(
        _flag_retracted_rows(warehouse.bronze(sheet).read(), source_file, file_keys_df)
        .filter("_withdrawn")
        .selectExpr(
            f"struct('{sheet.table}' AS source_table, _id AS source_row_id) AS row"
        )
        for sheet in SHEETS
    )
    _delete_retracted_rows(
        warehouse.violations,
        struct("source_table", "source_row_id"),
        _build_retraction_keys(row_ids_df),
    )
    # Row IDs can be reused once they are deleted from Bronze, so delete from Silver first.
    for get_table in (warehouse.validated, warehouse.quarantine, warehouse.bronze):
        deletes = [
            partial(_delete_retracted_rows, get_table(sheet), source_file, file_keys_df)
            for sheet in SHEETS
        ]
        run_concurrently(warehouse.spark, deletes)
    _delete_retracted_rows(warehouse.ledger, col("filename"), file_keys_df)

    refresh_gold(warehouse, RefreshMode.FULL)
    return expire_unreferenced_folders(warehouse)


def _build_retraction_keys(keys_df: DataFrame) -> DataFrame:
    return materialize(
        keys_df.toDF("_key").distinct().withColumn("_withdrawn", lit(True))
    )


def _flag_retracted_rows(df: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    # In every table, the first three columns form a nearly unique key.
    return join_lookups(
        df.withColumn("_key", key), struct(*df.columns[:3]), _key=listed
    )


def _delete_retracted_rows(table: AppendTable, key: Column, listed: DataFrame) -> None:
    def filter_retracted(df: DataFrame) -> DataFrame:
        return _flag_retracted_rows(df, key, listed).filter("_withdrawn")

    for batch in table.batches_with(filter_retracted, table.batches()):
        for offset in list_consumer_offsets(table):
            if not offset.allows_rewrite([batch]):
                raise RuntimeError(f"let the stream {offset.follower} catch up first")
        flagged_df = _flag_retracted_rows(table.scan([batch]), key, listed)
        table.rewrite([batch], flagged_df.filter("_withdrawn IS NULL"))
