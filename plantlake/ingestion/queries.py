"""Named queries on an extract's workbooks. Queries that load data use a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.audits.loads import count_rows_per_file
from plantlake.ingestion import sheets
from plantlake.runs import DEFAULT_RUN, Run
from plantlake.schemas import (
    CHANGEOVERS,
    ORDERS,
    PROGRESS,
    READINGS,
    SCRAP,
    SHEETS,
    STOPS,
    Sheet,
)
from plantlake.session import materialize
from plantlake.sources import drop_folder
from plantlake.sources.extract import Extract
from plantlake.sources.warehouse import Warehouse


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-null cell in the six sheets as text, before type casting."""
    return sheets.sheet_cells(_read_chunks(spark, data_dir)).drop(
        "column_name", "column_type"
    )


def workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header and its Bronze column. Rejected headers indicate schema drift."""
    return sheets.sheet_headers(_read_chunks(spark, data_dir))


def workbook_type_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would become null or overflow when cast, per file and column."""
    return sheets.count_cast_failures(_read_chunks(spark, data_dir))


def _read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.read_sheets(
        drop_folder.scan_packed_workbooks(Extract(spark, data_dir).workbooks())
    )
