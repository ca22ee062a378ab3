"""Read and write token ids as compressed binary shards, in document order.

The whole corpus uses one Huffman code, built from global token frequencies. A dataset is a folder
of shards plus a Parquet ``index`` with each shard's ``file``, ``n_docs``, ``n_tokens`` and global
token offset (``start``). Each shard is self-contained. All integers are little-endian::

    shard   "HUFFIDS1", u32 code table size, u8 code length per id, then frames until EOF
    frame   u64 document count, u64 block count, u64 encoded size in bytes
            per document: i64 doc_id, u8 doc_id validity flag, u64 token count
            per block of 512 ids: u64 offset of its first bit
            the encoded ids, most significant bit first
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, monotonically_increasing_id, xxhash64

from plantlake.llm.huffman import Code, compute_code_lengths
from plantlake.llm.tokenization import Tokens, pack_ids
from plantlake.llm.words import as_bytes, chunk_by_bytes, lengths_to_offsets
from plantlake.operators.ordered import (
    POSITION,
    sort_for_running_aggregates,
    with_running_aggregates,
    sum_before,
)
from plantlake.session import materialize
from plantlake.sources.folders import Folder, Workspace
from plantlake.sources.task_files import resolve_uri, write_atomically

_MAGIC = b"HUFFIDS1"
_SHARD_HEADER_FORMAT = "<8sI"
_FRAME_HEADER_FORMAT = "<QQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_CHECKPOINT_DTYPE = np.dtype("<i8")
_FRAME_BYTES = 4 << 20

_SHARDS_SCHEMA = "file string, n_docs bigint, n_tokens bigint"
_DECODED_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_shards(
    tokens: Tokens,
    folder: Folder,
    max_code_length: int = 18,
    tokens_per_shard: int | None = None,
) -> None:
    """Write token ids to a new folder, sorted by ``doc_id`` ascending (nulls last).

    Rows with the same ``doc_id`` are all written, ordered by a hash of their tokens. The folder is
    published only once complete; empty input produces an empty index. Each shard is read by one
    task, so its uncompressed size defaults to ``spark.sql.files.maxPartitionBytes``.
    """
    spark = folder.spark
    shard_size = (
        tokens_per_shard
        or spark._jconf.filesMaxPartitionBytes() // tokens.dtype.itemsize
    )
    with Workspace(folder.parent) as staging:
        # The last sort key lets even identical rows be split across shards.
        sort_keys = [asc_nulls_last("doc_id"), "content", "row"]
        tiebreakers = {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
        # Token ids rarely repeat in runs, so they only compress well with entropy coding.
        tokens.rows.withColumns(tiebreakers).write.parquet(
            f"{staging.path}/ids", compression="zstd"
        )
        staged_df = spark.read.parquet(f"{staging.path}/ids")
        counts = count_ids(Tokens(staged_df, tokens.dtype))
        lengths = compute_code_lengths(counts, max_code_length)
        n_shards = max(
            ceil(counts.sum() / shard_size), spark.sparkContext.defaultParallelism
        )

        dataset = (staging / "dataset").create()
        shards = materialize(
            staged_df.repartitionByRange(n_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "ids")
            .mapInArrow(
                partial(_write_shard, dataset.uri, lengths, tokens.dtype),
                _SHARDS_SCHEMA,
            )
        )
        index = with_running_aggregates(
            sort_for_running_aggregates(shards, "file"),
            [],
            start=sum_before("n_tokens"),
        )
        index.drop(POSITION).write.parquet((dataset / "index").path)
        dataset.move_to(folder)


def read_shards(folder: Folder) -> DataFrame:
    """Decode a dataset into one row per document.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and the ``ids``
    packed as little-endian unsigned 32-bit integers. A truncated shard fails the job.
    """
    spark = folder.spark
    index = spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
        (folder / "index").path
    )
    partitioned_index = index.repartitionByRange(max(index.count(), 1), "file")
    return partitioned_index.mapInArrow(
        partial(_read_shards, folder.uri), _DECODED_SCHEMA
    )


def count_ids(tokens: Tokens) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate, so each emits one count per id."""
    totals = (
        tokens.rows.select("ids")
        .mapInArrow(partial(_count_partition_ids, tokens.dtype), "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["n"].to_numpy()
    return counts


def _count_partition_ids(
    dtype: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for docs in _split_into_frames(batches):
        frame_counts = np.bincount(_unpack_ids(docs, dtype), minlength=len(counts))
        counts = frame_counts + np.pad(counts, (0, len(frame_counts) - len(counts)))
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _write_shard(
    uri: str, lengths: np.ndarray, dtype: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard. Task retries reuse the file name, leaving no duplicates."""
    chunks = _split_into_frames(batches)
    code = Code(lengths)
    shard = {
        "file": f"ids-{TaskContext.get().partitionId():09d}.huff",
        "n_docs": 0,
        "n_tokens": 0,
    }

    def encode_frame(docs: pa.RecordBatch) -> bytes:
        doc_meta = np.empty(len(docs), _DOCUMENT_DTYPE)
        doc_meta["doc_id"] = docs["doc_id"].fill_null(0).to_numpy()
        doc_meta["has_id"] = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        doc_meta["n_tokens"] = (
            pc.binary_length(docs["ids"]).to_numpy() // dtype.itemsize
        )
        data, checkpoints = code.encode(_unpack_ids(docs, dtype))
        shard["n_docs"] += len(docs)
        shard["n_tokens"] += int(doc_meta["n_tokens"].sum())
        header = struct.pack(
            _FRAME_HEADER_FORMAT, len(doc_meta), len(checkpoints), len(data)
        )
        return (
            header
            + doc_meta.tobytes()
            + checkpoints.astype(_CHECKPOINT_DTYPE).tobytes()
            + data
        )

    if first_chunk := next(chunks, None):
        fs, root = resolve_uri(uri)
        header = (
            struct.pack(_SHARD_HEADER_FORMAT, _MAGIC, len(lengths)) + lengths.tobytes()
        )
        frames = map(encode_frame, chain([first_chunk], chunks))
        write_atomically(fs, f"{root}/{shard['file']}", chain([header], frames))
        yield pa.RecordBatch.from_pylist([shard])


def _read_shards(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_uri(uri)
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        start = shard["start"]
        with fs.open_input_stream(
            f"{root}/{shard['file']}", compression=None
        ) as stream:
            for doc_meta, ids in _read_frames(stream):
                offsets = lengths_to_offsets(doc_meta["n_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_meta["doc_id"].copy(), mask=~doc_meta["has_id"]
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack_ids(ids.astype("<u4", copy=False), offsets),
                    }
                )
                start += len(ids)
        if start != shard["start"] + shard["n_tokens"]:
            raise ValueError(f"the shard {shard['file']} is cut off")


def _read_frames(stream: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def read_exact(n_bytes: int, prefix: bytes = b"") -> bytes:
        data = prefix + stream.read(n_bytes - len(prefix))
        if len(data) < n_bytes:
            raise ValueError("a shard is cut off")
        return data

    magic, n_ids = struct.unpack(
        _SHARD_HEADER_FORMAT, read_exact(struct.calcsize(_SHARD_HEADER_FORMAT))
    )
    if magic != _MAGIC:
        raise ValueError("the file is not a shard of token ids")
    code = Code(np.frombuffer(read_exact(n_ids), np.uint8))
    while first_byte := stream.read(1):
        header = read_exact(struct.calcsize(_FRAME_HEADER_FORMAT), first_byte)
        n_docs, n_blocks, n_bytes = struct.unpack(_FRAME_HEADER_FORMAT, header)
        doc_meta = np.frombuffer(
            read_exact(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        checkpoints = np.frombuffer(
            read_exact(n_blocks * _CHECKPOINT_DTYPE.itemsize), _CHECKPOINT_DTYPE
        )
        yield doc_meta, code.decode(
            read_exact(n_bytes), checkpoints, int(doc_meta["n_tokens"].sum())
        )


def _split_into_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_bytes(batch["ids"], _FRAME_BYTES)
    )


def _unpack_ids(docs: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(as_bytes(docs["ids"])), dtype)
