"""Ways of running queries in tests."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from plantlake.catalog import QUERIES
from plantlake.operators import joins, ordered
from tests.support.compare import to_records


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run named queries side by side, as one alone leaves most cores idle on so little data.

    Each finished future gives its query's rows, or raises its error in the test that asks for it.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda query: to_records(query(spark, data_dir)), QUERIES[name]
            )
            for name in names
        }


@contextmanager
def plans_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Send small inputs down the paths of large ones: no broadcasts, salted keys, many slices."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with (
            patch.multiple(joins, ESTIMATE_STRIDE=1, ROWS_PER_SALT=5),
            patch.multiple(ordered, ROWS_PER_SLICE=4),
        ):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)
