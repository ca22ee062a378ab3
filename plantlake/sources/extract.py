"""A read-only folder of input tables for the named queries."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantlake import schemas
from plantlake.functions.times import timestamp_literal
from plantlake.schemas import SHEETS, Sheet
from plantlake.session import new_scratch_folder
from plantlake.sources import drop_folder
from plantlake.sources.folders import Folder
from plantlake.sources.tables import resolve_current_data_path
from plantlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Extract:
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``.

    It contains the Bronze tables, their ingestion ledger and, optionally, pending workbooks and
    site rules. The ``bronze`` folder of a warehouse is a valid extract.
    """

    spark: SparkSession
    folder: str

    def bronze(self, sheet: Sheet, loaded_before: datetime | None = None) -> DataFrame:
        """Read a Bronze table, optionally only the rows ingested before ``loaded_before``."""
        df = self._read(sheet.table, sheet.bronze_schema)
        if loaded_before is None:
            return df
        return df.filter(df["_ingested_at"] < timestamp_literal(loaded_before))

    def bronze_tables(
        self, loaded_before: datetime | None = None
    ) -> dict[Sheet, DataFrame]:
        return {sheet: self.bronze(sheet, loaded_before) for sheet in SHEETS}

    def ledger(self) -> DataFrame:
        return self._read(schemas.LEDGER_TABLE, schemas.LEDGER_SCHEMA)

    def workbooks(self) -> DataFrame:
        """Read the packed drop folder, a table with one row per file."""
        return self._read("workbooks", schemas.WORKBOOKS_SCHEMA)

    def site_rules(self) -> DataFrame:
        return self._read("site_rules", schemas.SITE_RULES_SCHEMA)

    def new_warehouse(self) -> Warehouse:
        """Create a warehouse in shared scratch space, with this extract as its Bronze history."""
        root = new_scratch_folder(self.spark, "warehouse")
        return Warehouse(self.spark, root.path, history=self.folder)

    def new_drop_folder(self) -> Folder:
        """Unpack the pending workbooks into a new folder in shared scratch space."""
        folder = new_scratch_folder(self.spark, "drop")
        drop_folder.unpack_workbooks(self.workbooks(), folder)
        return folder

    def _read(self, table: str, schema: str) -> DataFrame:
        location = resolve_current_data_path(
            Folder(self.spark, self.folder) / f"{table}.parquet"
        )
        return self.spark.read.schema(schema).parquet(location.path).drop("batch")
