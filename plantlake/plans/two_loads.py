"""Replay an extract as two loads, to show how incremental loading handles its history."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plantlake.models.star import build_star_schema
from plantlake.plans.gold import RefreshMode, store_model
from plantlake.runs import Run
from plantlake.session import run_concurrently
from plantlake.sources.extract import Extract


def run_full_then_incremental_load(
    spark: SparkSession, data_dir: str, run: Run, cutoff: datetime, facts: Sequence[str]
) -> list[DataFrame]:
    """Fully load each fact as of the cutoff, merge in the current data, and return the tables.

    ``load_no`` identifies which of the two loads wrote a row.
    """
    warehouse = Extract(spark, data_dir).new_warehouse()
    cutoff_star = build_star_schema(
        spark, data_dir, Run(run.id, cutoff), loaded_before=cutoff
    )
    current_star = build_star_schema(spark, data_dir, run)

    def load_fact(fact: str) -> DataFrame:
        store_model(
            warehouse,
            fact,
            cutoff_star[fact].withColumn("load_no", lit(1)),
            RefreshMode.FULL,
        )
        batch = current_star[fact].withColumn("load_no", lit(2))
        return store_model(warehouse, fact, batch, RefreshMode.INCREMENTAL)

    return run_concurrently(spark, [partial(load_fact, fact) for fact in facts])
