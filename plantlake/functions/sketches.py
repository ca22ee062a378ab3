"""Shared sketch settings and helpers for approximate queries."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Distinct counts use HyperLogLog sketches with 2^14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14
TASKS_PER_MERGE_GROUP = 1_000


def merge_group() -> Column:
    """Group partitions for a two-stage sketch merge, so no single task merges every sketch."""
    return expr(f"spark_partition_id() div {TASKS_PER_MERGE_GROUP} AS merge_group")
