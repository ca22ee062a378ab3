"""Migration from a relational warehouse: copy its Bronze tables and ledger to an extract."""

from os import PathLike

from pyspark.sql import SparkSession

from plantlake.schemas import LEDGER_SCHEMA, LEDGER_TABLE, SHEETS
from plantlake.sources.database import Database
from plantlake.sources.tables import conform_to_schema


def copy_to_extract(
    spark: SparkSession,
    database: Database,
    output_dir: str | PathLike[str],
    prefix: str = "",
) -> None:
    """Copy the seven tables, whose names in the database start with ``prefix`` (e.g. ``staging.``).

    When passed to a warehouse as its ``history``, the extract preserves existing row ids, and
    therefore fact keys, and prevents previously ingested workbooks from being loaded again.
    """
    schemas = {sheet.table: sheet.bronze_schema for sheet in SHEETS} | {
        LEDGER_TABLE: LEDGER_SCHEMA
    }
    for table, schema in schemas.items():
        df = database.read_by_ranges(spark, prefix + table)
        # The first column is the table's auto-increment id, regardless of its name in the database.
        renamed = df.withColumnRenamed(df.columns[0], schema.split()[0])
        conform_to_schema(renamed, schema).write.parquet(
            f"{output_dir}/{table}.parquet"
        )
