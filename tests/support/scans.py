"""Helpers for collecting scan, shuffle and memory metrics from Spark's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession, log_dir: Path) -> Iterator[list[dict]]:
    """Capture Spark events for jobs run in the block. The yielded list is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.conf().clone().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    events = []
    try:
        yield events
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (log_dir / "events").read_text().splitlines())


def get_task_metrics(events: list[dict]) -> list[dict]:
    """Return the metrics of each completed task."""
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def get_plan_text(events: list[dict]) -> str:
    """Return all executed physical plans as a single string."""
    return "\n".join(event.get("physicalPlanDescription", "") for event in events)


@contextmanager
def rows_scanned(spark: SparkSession, log_dir: Path) -> Iterator[Counter]:
    """Count file scan output rows by location. The yielded counter is populated on exit."""
    row_counts, locations = Counter(), {}
    with logged_events(spark, log_dir) as events:
        yield row_counts

    for event in events:
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            nodes += node["children"]
            for metric in node["metrics"]:
                if (
                    metric["name"] == "number of output rows"
                    and "Location" in node["metadata"]
                ):
                    locations[metric["accumulatorId"]] = node["metadata"]["Location"]
        for update in event.get("Task Info", {}).get("Accumulables", ()):
            if update["ID"] in locations and event["Event"] == "SparkListenerTaskEnd":
                row_counts[locations[update["ID"]]] += int(update["Update"])


def count_rows_scanned_from(row_counts: Counter, name: str) -> int:
    """Return the number of rows scanned from paths containing ``name``."""
    return sum(n_rows for location, n_rows in row_counts.items() if name in location)
