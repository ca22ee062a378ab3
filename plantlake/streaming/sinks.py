"""Run streaming queries over the available data and write their micro-batches to tables."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from plantlake.functions.keys import row_fingerprint
from plantlake.operators.sets import latest_per_key, union_all
from plantlake.session import default_settings, is_local
from plantlake.sources.folders import Folder, Workspace
from plantlake.sources.tables import VersionedTable, scan_folders

# Use RocksDB because state without a watermark outgrows the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# After this many batches, a keyed table is compacted to one row per key.
COMPACT_AFTER = 16


def process_available(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    output_mode: str = "append",
    settings: dict[str, str] | None = None,
) -> None:
    """Process all data that has arrived since the checkpoint, then stop.

    ``settings`` apply only to this query and do not override values already set on the session.
    """
    writer = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    settings = dict(settings or {})
    if is_local(spark):
        # Each shuffle partition opens its own state store, and streams do not coalesce partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A streaming query copies the session config when it starts.
    with default_settings(spark, settings):
        query = writer.start()
    query.awaitTermination()


def collect_distinct_days(rows: DataFrame) -> set[str]:
    """Collect the distinct ``day`` values. The result is bounded by date range, not row count."""
    return {
        day for (day,) in rows.select(col("day").cast("string")).distinct().collect()
    }


@dataclass(frozen=True)
class LiveTable:
    """A table written by a single streaming query."""

    folder: Folder
    schema: str

    @property
    def checkpoint(self) -> Folder:
        """The checkpoint folder, inside the table because neither is valid without the other."""
        return self.folder / "_checkpoint"


@dataclass(frozen=True)
class KeyedTable(LiveTable):
    """A merge-on-read table with one row per key, partitioned by ``day`` if that is a key column.

    An upsert writes only the changed rows and a read takes the latest version of each key, so write
    cost is proportional to batch size. A row with ``is_deleted`` set is a tombstone for its key.
    """

    keys: Sequence[str]

    def follow(self, aggregate: DataFrame) -> None:
        """Upsert all available updates from a streaming aggregation on the table's keys."""
        process_available(
            aggregate, self.upsert, self.checkpoint, "update", STATE_SETTINGS
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the given days."""
        return self._current(self._batches.read(only=days))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows, unless the batch has already been committed."""
        committed_ids = self._batches.partition_values()
        id_col = lit(batch_id).cast("bigint")
        batch_df = rows.withColumn("batch_id", id_col)
        if str(batch_id) in committed_ids:
            # The batch must still be evaluated so that Spark commits its state store updates.
            batch_df.write.format("noop").mode("append").save()
        elif len(committed_ids) < COMPACT_AFTER:
            self._batches.replace_partitions(self._gathered(batch_df))
        else:
            compacted_df = self._current(union_all([self._batches.read(), batch_df]))
            self._batches.replace(
                self._gathered(compacted_df.withColumn("batch_id", id_col))
            )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(versions_df, self.keys, ["batch_id"])
        return latest_df.filter("is_deleted IS NOT TRUE").drop("is_deleted", "batch_id")

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by ``day``, if it is a key, to avoid writing one file per task per day."""
        return rows.hint("rebalance", "day") if "day" in self.keys else rows

    @property
    def _batches(self) -> VersionedTable:
        schema = f"{self.schema}, is_deleted boolean, batch_id bigint"
        return VersionedTable(
            self.folder, schema, ["batch_id", *{"day"}.intersection(self.keys)]
        )


@dataclass(frozen=True)
class DeduplicatedTable(LiveTable):
    """A table of distinct rows, partitioned by the date of its non-null ``time`` column.

    Duplicates can arrive arbitrarily late, so a state store would need a copy of the full history.
    Instead, each batch is anti-joined to the table's fingerprints in only the partitions it touches.
    """

    time: str

    def read(self) -> DataFrame:
        return self._scan(self.folder.glob("day=*")).drop("fingerprint")

    def add_unseen(self, rows: DataFrame, _: int = 0) -> None:
        """Append rows that are not already in the table. Safe to retry after a partial write."""
        columns = self._scan([]).drop("fingerprint").columns
        batch_df = rows.select(
            *columns,
            row_fingerprint(*columns).alias("fingerprint"),
            to_date(self.time).alias("day"),
        )
        partitions = {
            f"day={day}" for day in collect_distinct_days(batch_df)
        }.intersection(self.folder.glob("day=*"))
        existing_df = self._scan(partitions).select("fingerprint")
        new_df = batch_df.distinct().join(existing_df, "fingerprint", "left_anti")
        with Workspace(self.folder) as workspace:
            staging_dir = workspace / "rows"
            new_df.hint("rebalance", "day").write.partitionBy("day").parquet(
                staging_dir.path
            )
            for partition in staging_dir.glob("day=*"):
                (staging_dir / partition).move_to(
                    (self.folder / partition).unique("batch")
                )

    def _scan(self, day_folders: Collection[str]) -> DataFrame:
        schema = f"{self.schema}, fingerprint struct<high bigint, low bigint>"
        return scan_folders(
            self.folder.spark, schema, [self.folder / day for day in day_folders]
        )
