"""Parquet tables with atomic commits, so an interrupted job cannot leave a partial write.

Spark's overwrite mode deletes before it writes, and cannot overwrite a table that it is reading.
Every write therefore goes to a hidden staging folder, which is renamed into the table once
complete. Folder names alone determine which data is current, and data files are immutable. Each
table assumes a single writer.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from threading import Lock
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from plantlake.sources.folders import Folder, Workspace

_BATCH_NAME_PATTERN = re.compile(r"batch=(\d+)(?:-to(\d+)-rev(\d+))?(?:-for(\w+))?-")
_numbering_lock = Lock()


def empty_relation_sql(schema: str) -> str:
    """Return SQL for an empty relation that the optimizer can prune from unions and joins."""
    return f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(empty_relation_sql(schema))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns by name to match ``schema``."""
    return df.to(empty_frame(df.sparkSession, schema).schema)


def scan_folders(
    spark: SparkSession, schema: str, folders: Sequence[Folder]
) -> DataFrame:
    """Recursively read all Parquet files in the given folders."""
    if not folders:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(
        *(f.path for f in folders), recursiveFileLookup=True
    )


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer using the session's codec, or else zstd: snappy cannot compress hex keys."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def _next_sequence_number(names: Sequence[str]) -> str:
    """Return the next sequence number, given folder names such as ``version=000000007-...``."""
    numbers = [int(name.partition("=")[2].partition("-")[0]) for name in names]
    return f"{max(numbers, default=0) + 1:09d}"


def _parse_partition_value(partition_name: str) -> str:
    return unquote(partition_name.partition("=")[2])


@dataclass(frozen=True)
class Batch:
    """A folder holding the appends numbered ``first`` to ``last``. Table history is batch 0.

    A rewritten batch has a higher ``revision`` than the batches it supersedes.
    """

    folder: Folder
    first: int = 0
    last: int = 0
    revision: int = 0
    label: str = ""


def resolve_current_data_path(table: Folder) -> Folder:
    """Return the table's path, or a glob of its current batches if any have been superseded."""
    stored = _list_stored_batches(table)
    current = _current(stored)
    return (
        table
        if len(current) == len(stored)
        else table.any_of(b.folder.name for b in current)
    )


def _list_stored_batches(table: Folder) -> list[Batch]:
    batches = []
    for name in table.glob("batch=*"):
        first, last, revision, label = _BATCH_NAME_PATTERN.match(name).groups("")
        batches.append(
            Batch(table / name, *map(int, (first, last or first, revision or 0)), label)
        )
    return batches


def _current(batches: Sequence[Batch]) -> list[Batch]:
    current, last_rewritten = [], -1
    for batch in sorted(batches, key=lambda batch: (batch.first, -batch.revision)):
        if batch.last > last_rewritten:
            current.append(batch)
            if batch.revision:
                last_rewritten = batch.last
    return current


@dataclass(frozen=True)
class AppendTable:
    """A table that stores each appended batch in a numbered subfolder.

    ``history`` is the path of data loaded before the table existed. It is read in place.
    """

    folder: Folder
    schema: str
    history: Folder | None = None

    def exists(self) -> bool:
        return self.folder.exists()

    def read(self) -> DataFrame:
        """Read all rows. The result is empty if nothing has been written yet."""
        return self.scan(self.batches())

    def read_appended(self) -> DataFrame:
        """Read the appended rows, excluding ``history``."""
        return self.scan([batch for batch in self.batches() if batch.first])

    def read_last_batch(self) -> DataFrame:
        """Read the most recently appended batch."""
        return self.scan([batch for batch in self.batches()[-1:] if batch.first])

    def highest(self, column: str) -> int | None:
        """Return the maximum of a column that tends to grow with each batch, or ``None`` if empty.

        The last batch gives a lower bound, so the scan can skip older data using file statistics.
        """
        bound = self.read_last_batch().agg(F.max(column)).first()[0]
        df = self.read() if bound is None else self.read().filter(col(column) >= bound)
        return df.agg(F.max(column)).first()[0]

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        return scan_folders(
            self.folder.spark, self.schema, [batch.folder for batch in batches]
        )

    def batches(self) -> list[Batch]:
        """Return the current batches, oldest first."""
        stored = _list_stored_batches(self.folder)
        if self.history and self.history.exists():
            stored.append(Batch(resolve_current_data_path(self.history)))
        return _current(stored)

    def batches_with(
        self, row_filter: Callable[[DataFrame], DataFrame], candidates: Sequence[Batch]
    ) -> list[Batch]:
        """Return the candidate batches with at least one row that passes ``row_filter``."""
        matches = [
            b
            for b in candidates
            if not b.first and not row_filter(self.scan([b])).isEmpty()
        ]
        if appended := {
            batch.folder.name: batch for batch in candidates if batch.first
        }:
            batch_name = regexp_extract("_metadata.file_path", ".*/(batch=[^/]+)", 1)
            df = row_filter(
                self.scan(list(appended.values())).withColumn("_batch", batch_name)
            )
            matches += [
                appended[name] for (name,) in df.select("_batch").distinct().collect()
            ]
        return matches

    def replaced_folders(self) -> list[Folder]:
        """Return the folders of superseded batches."""
        stored = _list_stored_batches(self.folder)
        current = set(_current(stored))
        return [batch.folder for batch in stored if batch not in current]

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df``, matched to the table schema by name, and return the stored rows."""
        with Workspace(self.folder) as staging:
            _create_writer(conform_to_schema(df, self.schema)).parquet(
                (staging / "rows").path
            )
            return self.adopt(staging / "rows", label)

    def adopt(self, staged: Folder, label: str = "") -> DataFrame:
        """Commit a fully written Parquet folder, if it exists, as a batch and return its rows."""
        if not staged.exists():
            return self.scan([])
        with _numbering_lock:
            number = (
                max(
                    (batch.last for batch in _list_stored_batches(self.folder)),
                    default=0,
                )
                + 1
            )
            folder = self._commit(staged, f"{number:09d}", label)
        return self.scan([Batch(folder, number, number)])

    def rewrite(
        self,
        batches: Sequence[Batch],
        df: DataFrame,
        max_rows_per_file: int | None = None,
    ) -> None:
        """Atomically replace consecutive batches with a single batch containing ``df``.

        A task with more than ``max_rows_per_file`` rows writes multiple files.
        """
        options = {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
        revision = max(batch.revision for batch in batches) + 1
        batch_id = f"{batches[0].first:09d}-to{batches[-1].last}-rev{revision}"
        label = batches[0].label if len(batches) == 1 else ""
        with Workspace(self.folder) as staging:
            _create_writer(conform_to_schema(df, self.schema)).options(
                **options
            ).parquet((staging / "rows").path)
            self._commit(staging / "rows", batch_id, label)

    def _commit(self, staged: Folder, batch_id: str, label: str) -> Folder:
        folder = self.folder.unique(
            f"batch={batch_id}-for{label}" if label else f"batch={batch_id}"
        )
        staged.move_to(folder)
        return folder


@dataclass(frozen=True)
class VersionedTable:
    """A table that is overwritten in full or by partition, with one numbered subfolder per write.

    Each partition is read from the latest version that contains it, back to the last full snapshot.
    """

    folder: Folder
    schema: str | None = None
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. Without a declared schema, the table must already exist.

        ``only`` prunes the listing and the scan to these values of the innermost partition column.
        """
        spark = self.folder.spark
        paths = [
            f.path
            for f in self.current_folders()
            if only is None or _parse_partition_value(f.name) in only
        ]
        reader = spark.read.option("basePath", self.folder.path)
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(f"{self.folder.path} has not been written yet")
            return reader.parquet(*paths).drop("version")
        empty_df = empty_frame(spark, self.schema)
        if not paths:
            return empty_df
        return reader.schema(self.schema).parquet(*paths).select(*empty_df.columns)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the stored rows."""
        with Workspace(self.folder) as staging:
            staged = staging / "rows"
            _create_writer(df).partitionBy(*self.partition_by).parquet(staged.path)
            if self.partition_by and not self._partitions(staged):
                # An empty partitioned write produces no data files, so add one to keep the schema.
                placeholder = staged / self._partition_name(
                    [0] * len(self.partition_by)
                )
                df.drop(*self.partition_by).limit(0).write.parquet(placeholder.path)
            version = self._commit(staged, "full")
        return df.sparkSession.read.schema(df.schema).parquet(version.path)

    def replace_partitions(
        self, df: DataFrame, cleared: Sequence[Sequence] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``df`` and those listed in ``cleared``.

        ``cleared`` holds the values of the partition columns, for partitions that may end up empty.
        """
        with Workspace(self.folder) as staging:
            staged = staging / "rows"
            _create_writer(df).partitionBy(*self.partition_by).parquet(staged.path)
            written_partitions = set(map(unquote, self._partitions(staged)))
            for name in map(self._partition_name, cleared):
                if unquote(name) not in written_partitions:
                    (staged / name).create()
            self._commit(staged, "part")

    def current_folders(self) -> list[Folder]:
        """Return the folders that hold the current data."""
        versions = self._versions()
        if not self.partition_by:
            return [self.folder / version for version in versions[-1:]]
        latest_by_partition = {}
        for version in reversed(versions):
            for name in self._partitions(self.folder / version):
                latest_by_partition.setdefault(
                    unquote(name), self.folder / version / name
                )
            if "-full-" in version:
                break
        return list(latest_by_partition.values())

    def replaced_folders(self) -> list[Folder]:
        """Return the folders of superseded versions and partitions."""
        versions = self._versions()
        last_full = max(
            (i for i, name in enumerate(versions) if "-full-" in name), default=0
        )
        superseded = [self.folder / name for name in versions[:last_full]]
        current_paths = {folder.path for folder in self.current_folders()}
        for name in versions[last_full:] if self.partition_by else ():
            partitions = [
                self.folder / name / p for p in self._partitions(self.folder / name)
            ]
            stale = [
                folder for folder in partitions if folder.path not in current_paths
            ]
            # Keep the last full snapshot even when empty, as readers stop searching there.
            is_obsolete = len(stale) == len(partitions) and "-full-" not in name
            superseded += [self.folder / name] if is_obsolete else stale
        return superseded

    def partition_values(self) -> set[str]:
        """Return the current values of the outermost partition column, parsed from folder names."""
        depth = len(self.partition_by)
        return {
            _parse_partition_value(folder.path.split("/")[-depth])
            for folder in self.current_folders()
        }

    def _versions(self) -> list[str]:
        return self.folder.glob("version=*")

    def _partitions(self, version: Folder) -> list[str]:
        return version.glob("/".join(f"{column}=*" for column in self.partition_by))

    def _partition_name(self, values: Sequence) -> str:
        pairs = zip(self.partition_by, values)
        return "/".join(
            f"{column}={quote(str(value), safe='')}" for column, value in pairs
        )

    def _commit(self, staged: Folder, kind: str) -> Folder:
        version = self.folder.unique(
            f"version={_next_sequence_number(self._versions())}-{kind}"
        )
        staged.move_to(version)
        return version
