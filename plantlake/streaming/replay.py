"""Replay an extract's history through a streaming job in arrival order.

The history is split into batches by arrival time. The job resumes from its checkpoint for each
batch and then stops, so a replay also exercises checkpoint recovery.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket

from plantlake.functions.times import seconds_between
from plantlake.runs import Run
from plantlake.schemas import Sheet
from plantlake.session import run_concurrently, new_scratch_folder
from plantlake.sources import drop_folder
from plantlake.sources.extract import Extract
from plantlake.sources.folders import Workspace
from plantlake.sources.warehouse import Warehouse

NUM_REPLAY_BATCHES = 3


def replay_bronze(
    extract: Extract,
    sheets: Sequence[Sheet],
    job: Callable[[Warehouse, Run], None],
    run: Run,
) -> Warehouse:
    """Load an empty warehouse's Bronze tables in batches, running ``job`` after each batch."""
    spark = extract.spark
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse").path)
    with Workspace(warehouse.root) as staging_dir:

        def stage_batches(sheet: Sheet) -> None:
            batched_df = _with_replay_batch(extract.bronze(sheet), "_ingested_at")
            batched_df.write.partitionBy("delivery").parquet(
                (staging_dir / sheet.table).path
            )

        run_concurrently(spark, [partial(stage_batches, sheet) for sheet in sheets])
        for batch_no in range(NUM_REPLAY_BATCHES):
            for sheet in sheets:
                warehouse.bronze(sheet).adopt(
                    staging_dir / sheet.table / f"delivery={batch_no}"
                )
            job(warehouse, run)
    return warehouse


def replay_workbooks(
    extract: Extract, job: Callable[[str, Warehouse, Run], None], run: Run
) -> Warehouse:
    """Write pending workbooks to a drop folder in batches, running ``job`` after each batch."""
    warehouse = extract.new_warehouse()
    folder = new_scratch_folder(extract.spark, "drop")
    workbooks_df = _with_replay_batch(extract.workbooks(), "modified_at")
    for batch_no in range(NUM_REPLAY_BATCHES):
        drop_folder.unpack_workbooks(
            workbooks_df.filter(col("delivery") == batch_no), folder
        )
        job(folder.path, warehouse, run)
    return warehouse


def _with_replay_batch(df: DataFrame, arrival_col: str) -> DataFrame:
    """Assign each row to one of ``NUM_REPLAY_BATCHES`` equal-width arrival time buckets."""
    seconds = seconds_between("TIMESTAMP_NTZ '1970-01-01'", arrival_col).cast("double")
    lower_bound, upper_bound = df.agg(F.min(seconds), F.max(seconds) + 1).first()
    bucket = width_bucket(
        seconds, lit(lower_bound), lit(upper_bound), NUM_REPLAY_BATCHES
    )
    return df.withColumn("delivery", bucket - 1)
