"""Named queries that train models on an extract. Models are stored in shared scratch space."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantlake.ml import anomalies, machines, orders, stop_types
from plantlake.ml.evaluation import Backtest
from plantlake.models.star import StarSchema, build_star_schema
from plantlake.operators.sets import union_all
from plantlake.runs import DEFAULT_CUTOFF, DEFAULT_RUN, Run
from plantlake.schemas import STOPS
from plantlake.session import run_concurrently, new_scratch_folder
from plantlake.sources.extract import Extract

log = logging.getLogger(__name__)


def scrap_rate_regression(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the scrap rate of each order from the cutoff onward, training on earlier orders."""
    return _backtest_orders(
        orders.SCRAP_RATE, build_star_schema(spark, data_dir, run), cutoff
    ).predictions


def high_scrap_classifier(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the risk that an order's scrap rate exceeds 5%, using features known before it starts."""
    return _backtest_orders(
        orders.HIGH_SCRAP, build_star_schema(spark, data_dir, run), cutoff
    ).predictions


def order_duration_regression(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict an order's duration on its machine, using features known at planning time."""
    return _backtest_orders(
        orders.DURATION, build_star_schema(spark, data_dir, run), cutoff
    ).predictions


def stop_type_suggestion(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Suggest a type for each unlabeled stop and for each stop in the held-out test set."""
    return _backtest_stops(spark, data_dir, run, cutoff).predictions


def model_scorecard(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compare the held-out metrics of the four predictive models with their baselines."""
    star = build_star_schema(spark, data_dir, run, compute_once=["production_features"])
    features = star.production_features
    backtests = [
        partial(
            orders.backtest,
            task,
            features,
            cutoff,
            new_scratch_folder(spark, task.name),
        )
        for task in orders.TASKS
    ]
    backtests.append(partial(_backtest_stops, spark, data_dir, run, cutoff))
    return union_all(result.evaluation for result in run_concurrently(spark, backtests))


def machine_loss_clusters(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group machines into at most four clusters by OEE loss profile, and log the centroids."""
    profiles = machines.build_loss_profiles(
        build_star_schema(spark, data_dir, run).int_production_cadence
    )
    clustered = machines.cluster_machines(profiles)
    for cluster in sorted(machines.describe_clusters(clustered).collect()):
        log.info("loss cluster: %s", cluster.asDict())
    return clustered


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rank every valid order by how anomalous it is for its product, with the top contributing feature."""
    features = build_star_schema(spark, data_dir, run).production_features
    return anomalies.score_orders(orders.deduplicate_orders(features))


def _backtest_orders(task: orders.Task, star: StarSchema, cutoff: datetime) -> Backtest:
    features = star.production_features
    return orders.backtest(
        task, features, cutoff, new_scratch_folder(features.sparkSession, task.name)
    )


def _backtest_stops(
    spark: SparkSession, data_dir: str, run: Run, cutoff: datetime
) -> Backtest:
    staged = build_star_schema(spark, data_dir, run).stg_arrets
    bronze = Extract(spark, data_dir).bronze(STOPS)
    return stop_types.backtest(
        staged, bronze, cutoff, new_scratch_folder(spark, "stop_type")
    )
