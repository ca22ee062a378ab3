"""Batch reads, streaming reads and archiving for the drop folder that receives terminal exports.

Only top-level files ending in ``.xlsx`` are read. All readers return ``filename``, ``content``
and ``file_hash``, a SHA-256 used to detect duplicates even when they have been renamed.
"""

import hashlib
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, sha2

from plantlake.session import session_with_defaults, register_pickle_by_value
from plantlake.sources.folders import Folder
from plantlake.sources.tables import empty_frame
from plantlake.sources.task_files import resolve_uri, write_atomically

register_pickle_by_value(__name__)

SUFFIX = ".xlsx"
ARCHIVE = "archive"
# Workbooks are compressed XML; decoding this many bytes takes about 30 seconds on one core.
BYTES_PER_TASK = 32 << 20

_FILES_SCHEMA = "filename string, content binary"
_UNSUPPORTED_NAME_PATTERN = "^[._]|:"
_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "pathGlobFilter": f"*{SUFFIX}",
    # Disable partition discovery, or a subfolder named like a partition would hide sibling files.
    "recursiveFileLookup": True,
    # An editor's lock file can be deleted between listing and reading.
    "ignoreMissingFiles": True,
}


def scan(folder: Folder) -> DataFrame:
    """Read the pending workbooks without listing subfolders such as the ever-growing archive."""
    supported, unsupported = _list_pending_workbooks(folder)
    fallback_df = _read_directly(folder, unsupported)
    if not supported:
        return fallback_df
    df = _get_reader_session(folder).read.load(
        f"{folder.path}/*{SUFFIX}", **_BINARY_FILE_OPTIONS
    )
    # A union inherits the session of its left operand, which here is the caller's session.
    return fallback_df.unionByName(_select_top_level_files(df, folder))


def watch(
    folder: Folder, max_files_per_batch: int
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return a stream of workbooks and a batch DataFrame of those that cannot be streamed.

    Either is ``None`` if it has no files. As in :func:`scan`, subfolders are not listed.
    """
    supported, unsupported = _list_pending_workbooks(folder)
    fallback_df = _read_directly(folder, unsupported) if unsupported else None
    if not supported:
        return None, fallback_df
    stream_df = _get_reader_session(folder).readStream.load(
        f"{folder.path}/*{SUFFIX}",
        schema="path string, modificationTime timestamp_ltz, length bigint, content binary",
        maxFilesPerTrigger=max_files_per_batch,
        # Copied files keep their modification time, so never skip a file because of its age.
        maxFileAge="36500d",
        **_BINARY_FILE_OPTIONS,
    )
    return _select_top_level_files(stream_df, folder), fallback_df


def get_listing_settings(folder: Folder) -> dict[str, str]:
    """Return the Spark settings to use when listing the folder."""
    parallelism = folder.spark.sparkContext.defaultParallelism
    return {
        # Otherwise Spark starts one task per file, just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        # Otherwise Spark logs a stack trace, because the glob is not a file sink's output folder.
        "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    }


def scan_packed_workbooks(workbooks: DataFrame) -> DataFrame:
    """Read workbooks from a drop folder packed into a table (``file_path``, ``file_bytes``)."""
    files = workbooks.filter(
        f"NOT contains(file_path, '/') AND endswith(file_path, '{SUFFIX}')"
    )
    files = _repartition_if_small(files, "file_path")
    return _with_file_hash(
        files.selectExpr("file_path AS filename", "file_bytes AS content")
    )


def unpack_workbooks(workbooks: DataFrame, folder: Folder) -> None:
    """Write a packed drop folder out as files, on the executors.

    Skips existing files and paths that are not normalized relative paths, such as ``../name``.
    """

    def write_file(filesystem: fs.FileSystem, root: str, file: dict) -> None:
        path = f"{root}/{file['file_path']}"
        if path != posixpath.normpath(path) or filesystem.get_file_info(path).is_file:
            return
        if posixpath.dirname(path) != root:
            filesystem.create_dir(posixpath.dirname(path))
        write_atomically(filesystem, path, [file["file_bytes"]])

    _for_each_file(
        workbooks.select("file_path", "file_bytes"), folder.create(), write_file
    )


def archive(files: DataFrame, folder: Folder, day: date) -> None:
    """Move files (``filename``, ``file_hash``) to ``archive/<day>/``, on the executors.

    A file whose hash changed since it was read is left for the next run. Name collisions in the
    day's archive get a numeric suffix, so nothing is overwritten.
    """
    subfolder = f"{ARCHIVE}/{day.isoformat()}"

    def archive_file(filesystem: fs.FileSystem, root: str, file: dict) -> None:
        source = f"{root}/{file['filename']}"
        if not filesystem.get_file_info(source).is_file:
            return
        if (
            hashlib.sha256(_read_bytes(filesystem, source)).hexdigest()
            != file["file_hash"]
        ):
            return
        stem = f"{root}/{subfolder}/{file['filename'].removesuffix(SUFFIX)}"
        paths = (f"{stem}~{n}{SUFFIX}" if n else f"{stem}{SUFFIX}" for n in count())
        filesystem.create_dir(f"{root}/{subfolder}")
        filesystem.move(
            source, next(p for p in paths if not filesystem.get_file_info(p).is_file)
        )

    # Repartition, or Spark would put this small list in one task that then reads every file.
    # The key ignores numeric suffixes so that names that could collide share a partition.
    partition_key = regexp_replace("filename", r"~\d+", "")
    parallelism = folder.spark.sparkContext.defaultParallelism
    repartitioned_df = files.select("filename", "file_hash").repartition(
        parallelism, partition_key
    )
    _for_each_file(repartitioned_df, folder, archive_file)


def _get_reader_session(folder: Folder) -> SparkSession:
    """Create a session that caps input partitions at ``BYTES_PER_TASK``, or one larger file.

    A file source lists and bin-packs files using the session that defined it, not the one that
    runs it. It packs them by size, so coalescing would put all the largest files in one task.
    """
    # The default open cost limits a task to 32 files, however small they are.
    packing_settings = {"spark.sql.files.openCostInBytes": "128k"}
    session = session_with_defaults(
        folder.spark, packing_settings | get_listing_settings(folder)
    )
    max_partition_bytes = min(session._jconf.filesMaxPartitionBytes(), BYTES_PER_TASK)
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return session


def _list_pending_workbooks(
    folder: Folder,
) -> tuple[list[fs.FileInfo], list[fs.FileInfo]]:
    """List the workbooks that Spark's file sources support, and those they skip or fail on.

    A file is unsupported if it is empty, or if its name starts with a dot or an underscore or
    cannot be encoded in the JVM's locale. A colon in any name breaks Hadoop globbing for the
    whole folder.
    """
    filesystem, root = resolve_uri(folder.uri)
    entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    can_glob = not any(":" in entry.base_name for entry in entries)
    jvm_encoding = folder.spark._jvm.System.getProperty("sun.jnu.encoding")
    supports_unicode = jvm_encoding == "UTF-8" or not folder.uri.startswith("file:")
    supported, unsupported = [], []
    for entry in entries:
        if entry.is_file and entry.base_name.endswith(SUFFIX):
            can_read = entry.size > 0 and not re.search(
                _UNSUPPORTED_NAME_PATTERN, entry.base_name
            )
            can_encode = supports_unicode or entry.base_name.isascii()
            (supported if can_glob and can_read and can_encode else unsupported).append(
                entry
            )
    return supported, unsupported


def _read_directly(folder: Folder, entries: list[fs.FileInfo]) -> DataFrame:
    if not entries:
        return _with_file_hash(empty_frame(folder.spark, _FILES_SCHEMA))
    uri = folder.uri

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_uri(uri)
        for name in (
            name for batch in batches for name in batch["filename"].to_pylist()
        ):
            content = _read_bytes(filesystem, f"{root}/{name}")
            yield pa.RecordBatch.from_pylist([{"filename": name, "content": content}])

    filenames = pa.table({"filename": [entry.base_name for entry in entries]})
    return _with_file_hash(
        folder.spark.createDataFrame(filenames).mapInArrow(read, _FILES_SCHEMA)
    )


def _for_each_file(
    files: DataFrame, folder: Folder, action: Callable[[fs.FileSystem, str, dict], None]
) -> None:
    """Apply ``action`` to each row, on the executors. The action must be idempotent."""
    uri = folder.uri

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_uri(uri)
        for batch in batches:
            for file in batch.to_pylist():
                action(filesystem, root, file)
        return iter(())

    files.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _select_top_level_files(binary_files: DataFrame, folder: Folder) -> DataFrame:
    depth = len(re.split("/+", folder.uri)) + 1
    df = binary_files.filter(
        f"size(split(_metadata.file_path, '/+')) = {depth}"
    ).filter(f"NOT _metadata.file_name RLIKE '{_UNSUPPORTED_NAME_PATTERN}'")
    return _with_file_hash(
        df.selectExpr("substring_index(path, '/', -1) AS filename", "content")
    )


def _with_file_hash(files: DataFrame) -> DataFrame:
    return files.withColumn("file_hash", sha2("content", 256))


def _repartition_if_small(files: DataFrame, name: str) -> DataFrame:
    """Repartition if cores would be idle: decoding a byte costs far more than shuffling it."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores, name)
        if files.rdd.getNumPartitions() < cores
        else files
    )
