"""Storage locations of the warehouse tables."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import SparkSession

from plantlake import schemas
from plantlake.schemas import Sheet
from plantlake.sources.folders import Folder
from plantlake.sources.tables import AppendTable, VersionedTable
from plantlake.sources.violation_log import ViolationLog


class Warehouse:
    """The tables under one root folder. Each table is created on first write.

    ``history`` may point to an extract (see :class:`plantlake.sources.extract.Extract`) with Bronze
    tables and a ledger that predate this warehouse. They are read in place and never written to.

    If ``catalog_prefix`` is set, jobs register Gold in Spark's catalog: ``""`` gives names such as
    ``gold.dim_machine``, and ``"plant_"`` gives ``plant_gold.dim_machine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike[str],
        history: str | PathLike[str] | None = None,
        catalog_prefix: str | None = None,
    ) -> None:
        self.spark = spark
        self.catalog_prefix = catalog_prefix
        self.root = Folder(spark, root)
        self._history = Folder(spark, history) if history else None

        self.ledger = self._loaded(schemas.LEDGER_TABLE, schemas.LEDGER_SCHEMA)
        self.ingestion_reports = AppendTable(
            self.root / "reports/ingestion", schemas.INGESTION_REPORT_SCHEMA
        )
        self.run_log = self.table("quality", "run_log", schemas.RUN_LOG_SCHEMA)
        self.violations = ViolationLog(
            self.root / "quality/check_results", schemas.VIOLATION_SCHEMA
        )

    def bronze(self, sheet: Sheet) -> AppendTable:
        return self._loaded(sheet.table, sheet.bronze_schema)

    def validated(self, sheet: Sheet) -> AppendTable:
        return AppendTable(
            self.root / "validated" / sheet.table, sheet.validated_schema
        )

    def quarantine(self, sheet: Sheet) -> AppendTable:
        return AppendTable(
            self.root / "quarantine" / sheet.table, sheet.quarantine_schema
        )

    def row_tables(self) -> dict[tuple[str, str], AppendTable]:
        """Return the Bronze and Silver tables and the violation log, keyed by layer and name."""
        layers = {
            "bronze": self.bronze,
            "validated": self.validated,
            "quarantine": self.quarantine,
        }
        tables = {
            (layer, sheet.table): get_table(sheet)
            for layer, get_table in layers.items()
            for sheet in schemas.SHEETS
        }
        return tables | {("log", "violation_log"): self.violations}

    def table(
        self,
        layer: str,
        name: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> VersionedTable:
        """Return a versioned table that can be overwritten, such as a dimension or a log."""
        return VersionedTable(self.root / layer / name, schema, partition_by)

    def _loaded(self, name: str, schema: str) -> AppendTable:
        # Use the same table names as an extract so the named queries can run on <root>/bronze.
        folder_name = f"{name}.parquet"
        history = self._history / folder_name if self._history else None
        return AppendTable(self.root / "bronze" / folder_name, schema, history)
