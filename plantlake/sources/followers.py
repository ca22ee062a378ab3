"""Streaming reads of an append table, including its history, that tolerate compaction.

Spark's file source treats every new file as new data, even one that only replaces other files. Each
consumer therefore stores an offset in the table and reads only the batches from that offset on.
A rewrite must not mix consumed and unconsumed batches.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from plantlake.sources.folders import Folder
from plantlake.sources.tables import AppendTable, Batch

_OFFSETS_DIR = "_followers"
_MAX_BATCH_NUMBER = 10**9


class ConsumerOffset(NamedTuple):
    """A consumer has read all batches before ``read_before``, and none from ``unread_from`` on."""

    follower: str
    read_before: int = 0
    unread_from: int = 0

    def allows_rewrite(self, batches: Sequence[Batch]) -> bool:
        return (
            batches[-1].last < self.read_before or batches[0].first >= self.unread_from
        )


def list_consumer_offsets(table: AppendTable) -> list[ConsumerOffset]:
    fields = (name.rsplit("-", 2) for name in (table.folder / _OFFSETS_DIR).glob("*"))
    return [ConsumerOffset(consumer, *map(int, bounds)) for consumer, *bounds in fields]


@contextmanager
def following(table: AppendTable, checkpoint: Folder) -> Iterator[DataFrame]:
    """Yield the table as a stream. The ``with`` block must process all available data.

    The consumer is named after the checkpoint's parent folder, and its stored offset is ignored if
    the checkpoint is missing. A failed block is safe to retry.
    """
    consumer = checkpoint.parent.name
    stored = next(
        (o for o in list_consumer_offsets(table) if o.follower == consumer),
        ConsumerOffset(consumer),
    )
    start_offset = stored.read_before if checkpoint.exists() else 0
    pending = _commit_offset(
        table, stored, ConsumerOffset(consumer, start_offset, _MAX_BATCH_NUMBER)
    )
    end_offset = _get_end_offset(table)
    yield _read_unconsumed_rows(table, start_offset)
    _commit_offset(
        table, pending, ConsumerOffset(consumer, end_offset, _get_end_offset(table))
    )


def _read_unconsumed_rows(table: AppendTable, start_offset: int) -> DataFrame:
    def read_stream(pattern: Folder) -> DataFrame:
        # A load may be committed long after it was written, so never skip a file based on its age.
        reader = pattern.spark.readStream.schema(table.schema).option(
            "maxFileAge", "36500d"
        )
        return reader.parquet(pattern.path, recursiveFileLookup=True)

    batch = regexp_extract("_metadata.file_path", ".*/(batch=[^/]+)", 1)
    stale = [folder.name for folder in table.replaced_folders()]
    df = read_stream(table.folder.any_of(_batch_globs_from(start_offset))).filter(
        ~batch.isin(stale)
    )
    if table.history is None:
        return df
    # A checkpoint requires a fixed number of sources, so keep the history source even when empty.
    history = table.folder / "_no_history"
    for oldest in table.batches()[:1]:
        if start_offset == oldest.first == oldest.revision == 0:
            history = oldest.folder
    # A single file can only be streamed through a glob.
    return df.unionByName(read_stream(history.parent.any_of([history.name])))


def _batch_globs_from(start_offset: int) -> list[str]:
    """Return globs for the batches whose first sequence number is at least ``start_offset``."""
    digits = f"{start_offset:09d}"
    higher = (
        f"{digits[:i]}[{int(digit) + 1}-9]"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    return [f"batch={prefix}*" for prefix in (digits, *higher)]


def _get_end_offset(table: AppendTable) -> int:
    return max((batch.last + 1 for batch in table.batches()), default=0)


def _commit_offset(
    table: AppendTable, old: ConsumerOffset, new: ConsumerOffset
) -> ConsumerOffset:
    """Update an offset atomically by renaming the empty marker folder whose name encodes it."""
    source, target = (
        table.folder / _OFFSETS_DIR / "-".join(map(str, o)) for o in (old, new)
    )
    if old != new:
        source.create().move_to(target)
    return new
