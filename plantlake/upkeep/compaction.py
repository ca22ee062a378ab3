"""Compact the small files written by daily loads and micro-batches, without changing any rows."""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

from plantlake.session import run_concurrently
from plantlake.sources.folders import Folder
from plantlake.sources.followers import list_consumer_offsets
from plantlake.sources.tables import AppendTable, Batch
from plantlake.sources.warehouse import Warehouse
from plantlake.upkeep.expiry import expire_unreferenced_folders

TARGET_FILE_BYTES = 256 << 20

# Tasks read whole files, so their sizes vary. Output up to this multiple of the target isn't split.
_MAX_FILE_SIZE_RATIO = 1.5


def compact(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[Folder]:
    """Compact small files in Bronze, Silver, the ledger and the violation log.

    Each merge is committed by a single rename, so an interruption cannot lose or duplicate rows,
    and a second call is a no-op. History is left in place. Returns the result of
    :func:`expire_unreferenced_folders`.
    """
    tables = [warehouse.ledger, *warehouse.row_tables().values()]
    run_concurrently(
        warehouse.spark,
        [partial(_compact_table, table, target_file_bytes) for table in tables],
    )
    return expire_unreferenced_folders(warehouse)


def _compact_table(table: AppendTable, target_bytes: int) -> None:
    """Compact in repeated passes, since merged data is smaller and may qualify for merging again."""
    while merges := [
        (batches, n_files)
        for batches in _find_compaction_groups(table, target_bytes)
        if 2 * (n_files := _target_file_count(batches, target_bytes))
        <= sum(map(_count_files, batches))
    ]:
        for batches, n_files in merges:
            _merge_batches(table, batches, n_files)


def _merge_batches(table: AppendTable, batches: Sequence[Batch], n_files: int) -> None:
    """Coalesce the batches into fewer files without a shuffle or sort.

    Each input file's rows stay contiguous, so Parquet page statistics still allow data skipping
    by ID and run.
    """
    df = table.scan(batches)
    max_rows_per_file = ceil(_MAX_FILE_SIZE_RATIO * df.count() / n_files)
    table.rewrite(batches, df.coalesce(n_files), max_rows_per_file)


def _find_compaction_groups(
    table: AppendTable, target_bytes: int
) -> Iterator[list[Batch]]:
    """Yield groups of adjacent small-file batches that each stream has read fully or not at all."""
    offsets, group = list_consumer_offsets(table), []
    for batch in table.batches():
        is_small = (
            batch.first > 0
            and 2 * batch.folder.n_bytes() < target_bytes * _count_files(batch)
        )
        if not (
            is_small
            and all(offset.allows_rewrite([*group, batch]) for offset in offsets)
        ):
            yield group
            group = []
        if is_small and all(offset.allows_rewrite([batch]) for offset in offsets):
            group.append(batch)
    yield group


def _target_file_count(batches: Sequence[Batch], target_bytes: int) -> int:
    return max(ceil(sum(batch.folder.n_bytes() for batch in batches) / target_bytes), 1)


def _count_files(batch: Batch) -> int:
    return len(batch.folder.glob("*.parquet"))
