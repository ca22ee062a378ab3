"""Backtest results: a model's held-out predictions and their evaluation against a naive baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plantlake.sources.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Predictions for the rows after a cutoff, and one row with the metric and its baseline."""

    predictions: DataFrame
    evaluation: DataFrame


def record_evaluation(
    metrics: DataFrame, model_name: str, metric_name: str, folder: Folder
) -> DataFrame:
    """Save one row of ``value``, ``baseline`` and ``n_test`` alongside the model, and log it."""
    evaluation = metrics.select(
        lit(model_name).alias("model"),
        lit(metric_name).alias("measure"),
        col("value").cast("double"),
        col("baseline").cast("double"),
        "n_test",
    )
    stored = (folder / "evaluation").store(evaluation)
    log.info("%s: %s is %s against a baseline of %s, on %d test rows", *stored.first())
    return stored
