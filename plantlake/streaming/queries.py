"""Named queries that replay an extract through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from plantlake.audits.loads import count_rows_per_file
from plantlake.operators.sets import union_all
from plantlake.plans.live import compute_live_totals, run_live
from plantlake.plans.quality import read_validation_results
from plantlake.quality.verdicts import VERDICT_COLUMNS
from plantlake.runs import DEFAULT_RUN, Run
from plantlake.schemas import ORDERS, SCRAP, SHEETS, STOPS
from plantlake.sources.extract import Extract
from plantlake.streaming import orders, stops
from plantlake.streaming.replay import replay_bronze, replay_workbooks


def stream_order_state(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each order's current state after streaming late and out-of-order snapshots."""
    warehouse = replay_bronze(
        Extract(spark, data_dir), [ORDERS], orders.update_order_state, run
    )
    return orders.get_order_state_table(warehouse).read()


def stream_order_losses(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each order's downtime and scrap features, aggregated from two streams."""
    extract = Extract(spark, data_dir)
    warehouse = replay_bronze(extract, [STOPS, SCRAP], orders.update_order_losses, run)
    return orders.get_order_losses_table(warehouse).read()


def stream_stop_dedup(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return stops deduplicated across exports, even when duplicates arrive weeks later."""
    warehouse = replay_bronze(
        Extract(spark, data_dir), [STOPS], stops.update_distinct_stops, run
    )
    return stops.get_distinct_stops_table(warehouse).read()


def stream_downtime_windows(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return downtime per machine and eight-hour shift, including late-arriving stops."""
    warehouse = replay_bronze(
        Extract(spark, data_dir), [STOPS], stops.update_shift_downtime, run
    )
    return stops.get_shift_downtime_table(warehouse).read()


def stream_stop_bursts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return bursts of three or more closely spaced stops, which indicate a developing fault."""
    return stops.bursts(
        replay_bronze(Extract(spark, data_dir), [STOPS], stops.update_bursts, run)
    )


def stream_run_end_to_end(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return totals for the six live tables after streaming the history and incoming workbooks."""
    return compute_live_totals(
        replay_workbooks(Extract(spark, data_dir), run_live, run)
    )
