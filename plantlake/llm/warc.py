"""Write web pages to WARC archives (ISO 28500) and read archives in parallel byte-range splits.

Each record is a separate gzip member, so a reader can start at any record. A task scans its split
for the gzip magic number, syncs to the first offset where records decode, and reads every record
that starts in the split, even if it ends beyond it. This lets many tasks read one large archive
without an index or a shuffle of its contents.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    regexp_extract,
    sha2,
    substring_index,
    when,
)

from plantlake.llm.columns import text_or_empty
from plantlake.operators.joins import join_lookups
from plantlake.session import materialize
from plantlake.sources.folders import Folder, Workspace
from plantlake.sources.task_files import resolve_uri, write_atomically

SUFFIX = ".warc.gz"
SPLIT_BYTES = 32 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 << 10
_BATCH_BYTES = 4 << 20
# A payload that is itself an archive may be stored verbatim, but deflate limits a stored block to
# this size. A longer run of consecutive records must therefore belong to the outer archive.
_MAX_STORED_BLOCK_BYTES = 65_535

_RECORD_SCHEMA = "file string, offset bigint, headers map<string, string>, http string, payload binary"
_RECORD_ARROW_TYPE = pa.struct(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http": pa.string(),
        "payload": pa.binary(),
    }
)


class InvalidRecordError(ValueError):
    """The bytes at an offset are not a gzip member containing exactly one complete WARC record."""


def write_pages(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    compression_level: int = 3,
) -> None:
    """Archive each row (``page_id``, ``url``, ``html``) in a new folder, one file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a ``response``, and its duplicates as ``revisit`` records that reference it and store
    no payload. Rows that tie on that id are all responses, and a null id is never referenced.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Other
    columns are ignored. ``captured_at`` must be in UTC. The folder is published only once the write
    completes, and is empty if there are no rows.
    """
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("digest", sha2("payload", 256))
    originals = (
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            count("*").alias("n_pages"),
            expr(
                "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS original"
            ),
        )
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    records = join_lookups(hashed, "page_id", digest=materialize(originals))
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    with Workspace(folder.parent) as workspace:
        staging_folder = (workspace / "files").create()
        write_partition = partial(
            _write_file, staging_folder.uri, date, compression_level
        )
        records.mapInArrow(write_partition, "done boolean").write.format("noop").mode(
            "append"
        ).save()
        staging_folder.move_to(folder)


def read_records(folder: Folder, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read every record exactly once from the archives in a folder and its subfolders.

    Returns each record's ``file`` and ``offset``, its ``headers`` keyed by lowercase name, the
    ``http`` status line and headers if it holds an HTTP message, and the raw ``payload`` after them.
    A corrupt or truncated archive fails the job with the file name and offset; nothing is skipped.
    """
    listing = folder.spark.read.load(
        folder.path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    splits = materialize(
        listing.filter("length > 0")
        .selectExpr(
            "_metadata.file_path AS file",
            "length",
            f"explode(sequence(0L, length - 1, {split_bytes})) AS start",
        )
        .selectExpr("file", "start", f"least(start + {split_bytes}, length) AS end")
    )
    n_bytes = splits.selectExpr("sum(end - start)").first()[0] or 0
    n_tasks = max(n_bytes // SPLIT_BYTES, folder.spark.sparkContext.defaultParallelism)
    return splits.repartitionByRange(n_tasks, "file", "start").mapInArrow(
        _read_ranges, _RECORD_SCHEMA
    )


def read_pages(folder: Folder, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the pages archived by :func:`write_pages`.

    Returns ``page_id``, ``url``, ``record_type`` and the stored ``payload``. For a revisit, the
    payload is empty and ``refers_to`` holds the original page's id. ``payload_bytes`` and
    ``payload_digest`` (SHA-256) describe the full payload for both record types.
    """
    declared_bytes = regexp_extract(
        "http", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("bigint")
    declared_digest = substring_index(col("headers")["warc-payload-digest"], ":", -1)
    is_revisit = col("headers")["warc-type"] == "revisit"
    return read_records(folder, split_bytes).select(
        col("headers")["page-id"].cast("bigint").alias("page_id"),
        col("headers")["warc-target-uri"].alias("url"),
        col("headers")["warc-type"].alias("record_type"),
        col("headers")["refers-to-page-id"].cast("bigint").alias("refers_to"),
        "payload",
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
    )


def _write_file(
    uri: str, date: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition to an archive. Task retries are idempotent because they reuse the path."""
    pages = (page for batch in batches for page in batch.to_pylist())
    if first_page := next(pages, None):
        filesystem, root = resolve_uri(uri)
        path = f"{root}/pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
        records = (_format_record(page, date) for page in chain([first_page], pages))
        write_atomically(
            filesystem,
            path,
            (gzip.compress(record, level, mtime=0) for record in records),
        )
    return iter(())


def _format_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _format_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _target_uri(page: dict) -> str:
    """Return the URL with spaces and control characters escaped to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    capture_key = f"{_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, capture_key).urn}>"


class _Record(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for record in _read_split_records(**split):
            http_headers, payload = None, record.block
            if record.headers.get("content-type", "").startswith("application/http"):
                raw_headers, _, payload = record.block.partition(_BLANK_LINE)
                http_headers = raw_headers.decode("latin-1")
            rows.append(
                (split["file"], record.start, record.headers, http_headers, payload)
            )
            n_bytes += len(record.block) + record.end - record.start
            if n_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, _RECORD_ARROW_TYPE)
                )
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_ARROW_TYPE))


def _read_split_records(file: str, start: int, end: int) -> Iterator[_Record]:
    filesystem, path = resolve_uri(file)
    with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as stream:
        candidates = (
            pos
            for pos in _find_magic_offsets(stream, start, end)
            if _is_record_start(stream, pos)
        )
        first_offset = next(candidates, None) if start else 0
        if first_offset is None:
            return
        lookahead_end = None
        try:
            for record in _read_records_from(stream, first_offset):
                if record.start < end:
                    yield record
                    continue
                # Validate past the split boundary: corruption here would make the next task
                # skip its first records as false positives.
                lookahead_end = lookahead_end or record.start + _MAX_STORED_BLOCK_BYTES
                if record.end > lookahead_end:
                    return
        except InvalidRecordError as error:
            raise InvalidRecordError(f"{file} is damaged: {error}") from error


def _find_magic_offsets(stream: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        stream.seek(offset)
        data = stream.read(min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1)
        yield from (offset + match.start() for match in re.finditer(_GZIP_MAGIC, data))


def _is_record_start(stream: BinaryIO, offset: int) -> bool:
    try:
        for record in _read_records_from(stream, offset):
            if record.end > offset + _MAX_STORED_BLOCK_BYTES:
                break
    except InvalidRecordError:
        return False
    return True


def _read_records_from(stream: BinaryIO, offset: int) -> Iterator[_Record]:
    stream.seek(offset)
    while stream.peek(1):
        try:
            record = _decode_record(stream)
        except (zlib.error, ValueError, KeyError) as error:
            raise InvalidRecordError(f"no record at byte {offset}: {error}") from error
        yield record
        offset = stream.seek(record.end)


def _decode_record(stream: BinaryIO) -> _Record:
    """Decompress and parse one gzip member, failing fast if it is not exactly one WARC record."""
    start = stream.tell()
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    data = bytearray()

    def decompress_chunk() -> None:
        compressed = b"" if decompressor.eof else stream.read(_READ_BYTES)
        if not compressed:
            raise ValueError("it ends too early")
        data.extend(decompressor.decompress(compressed))

    while (header_end := data.find(_BLANK_LINE)) < 0:
        decompress_chunk()
        if not b"WARC/".startswith(data[:5]):
            raise ValueError("it has no WARC header")
    lines = data[:header_end].decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {
        name.lower(): value.strip(" \t") for name, colon, value in fields if colon
    }

    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    while not decompressor.eof and len(data) <= block_end + len(_BLANK_LINE):
        decompress_chunk()
    if data[block_end:] != _BLANK_LINE:
        raise ValueError("its length is not that of one record")
    end = stream.tell() - len(decompressor.unused_data)
    return _Record(start, end, headers, bytes(data[block_start:block_end]))
