"""The daily pipeline: ingestion, quality checks and the Gold refresh, run in sequence."""

from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame

from plantlake.plans.gold import RefreshMode, refresh_gold
from plantlake.plans.ingest import ingest
from plantlake.plans.quality import check_quality
from plantlake.quality.rules import DEFAULT_THRESHOLDS, OeeThresholds
from plantlake.runs import Run
from plantlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyReports:
    """Ingestion status per sheet, quality rate per table, OEE anomalies and constraint results.

    The anomalies are read from the violation log. The rest is stored in the ``reports`` folder.
    """

    ingestion: DataFrame
    quality: DataFrame
    oee_anomalies: DataFrame
    constraints: DataFrame


def run_daily(
    drop_folder: str | PathLike[str],
    warehouse: Warehouse,
    run: Run,
    mode: RefreshMode = RefreshMode.FULL,
    thresholds: OeeThresholds = DEFAULT_THRESHOLDS,
) -> DailyReports:
    """Run the pipeline end to end, from the drop folder's workbooks to the feature table.

    Bad files, a low quality rate and failed checks are reported without failing the run. Stages
    share state only through the warehouse, so the pipeline can be rerun after any interruption.
    """
    ingestion_report = ingest(drop_folder, warehouse, run)
    quality_result = check_quality(warehouse, run, thresholds)
    quality_report = (
        warehouse.table("reports", "quality")
        .replace(quality_result.summary())
        .orderBy("line_no")
    )
    return DailyReports(
        ingestion_report,
        quality_report,
        quality_result.oee_anomalies(),
        refresh_gold(warehouse, mode),
    )
