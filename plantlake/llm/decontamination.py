"""Detection of benchmark questions and answers in training documents.

Each sliding window (n-gram) of ``window_words`` words in a benchmark item becomes a pattern in an
Aho-Corasick automaton. Texts and patterns are normalised identically, so matching ignores case,
punctuation and line breaks. Texts are scanned once, within their existing partitions, and matches
are mapped back to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from plantlake.llm.columns import (
    ROW_KEY,
    alphanumeric_words,
    pack_rows,
    apply_text_udf,
    row_key,
    unpack_rows,
)
from plantlake.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    merge_spans,
    lengths_to_offsets,
)
from plantlake.operators.sets import union_all
from plantlake.session import materialize

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPAN_SCHEMA = ", ".join(f"{name} bigint" for name in _SPAN_FIELDS)
_HITS_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<{_SPAN_SCHEMA}>>"
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


@dataclass(frozen=True)
class Benchmark:
    """A table of benchmark items with an ``item_id`` and the text columns named in ``fields``.

    A field with fewer than ``window_words`` words yields one window; a field that is null or has no
    words yields none. In each Python worker, an automaton uses about 50 bytes of memory per byte of
    window text. If the windows exceed ``max_automaton_bytes``, they are split into blocks, with one
    scan per block.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window_words: int = 10
    max_automaton_bytes: int = 4 << 20


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    ``n_words``   number of words (runs of letters, digits and non-ASCII characters); 0 for null
    ``n_hit``     number of words covered by a matching window
    ``item_ids``  distinct ids of the matching items, sorted as strings; an item with a null id
                  still matches but is not listed
    ``spans``     matched spans as zero-based, half-open ranges: ``first_word`` to ``end_word`` in
                  words, and ``start`` to ``end`` in code points of the original text

    Rows are processed independently, so duplicates get the same result. Existing columns with these
    names are replaced. An empty benchmark produces no matches.
    """
    *other_blocks, last_block = _build_window_blocks(benchmark)
    rows, prior_hit_cols = pack_rows(docs, "text", *row_key()), []
    if other_blocks:
        scans = (rows.select(*ROW_KEY, _find_hits(block)) for block in other_blocks)
        hits = union_all(materialize(scan.filter("hits.n_hit > 0")) for scan in scans)
        hits_by_key = hits.groupBy(*ROW_KEY).agg(collect_set("hits").alias("earlier"))
        rows, prior_hit_cols = rows.join(hits_by_key, ROW_KEY, "left"), ["earlier"]
    return unpack_rows(
        rows.select("row", _find_hits(last_block, *prior_hit_cols)), "hits"
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop documents that match any benchmark window, leaving all columns unchanged."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("document"))
    return (
        find_contamination(wrapped, benchmark).filter("n_hit = 0").select("document.*")
    )


def _build_window_blocks(benchmark: Benchmark) -> list[DataFrame]:
    """Build (``item_id``, ``window``) rows, split by hash into blocks small enough to broadcast."""
    texts = explode(array(*benchmark.fields)).alias("text")
    length = benchmark.window_words
    starts = sequence(lit(1), greatest(size("words") - length + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, length), " ")
    )
    windows = (
        benchmark.items.select(col("item_id").cast("string"), texts)
        .select("item_id", alphanumeric_words().alias("words"))
        .select("item_id", explode(ngrams).alias("window"))
        .filter("window <> ''")
    )
    n_bytes = windows.agg(F.sum(octet_length("window"))).first()[0] or 1
    n_blocks = ceil(n_bytes / benchmark.max_automaton_bytes)
    block_id = pmod(xxhash64("window", "item_id"), lit(n_blocks))
    return [windows.filter(block_id == i) for i in range(n_blocks)]


def _find_hits(windows: DataFrame, *earlier: str) -> Column:
    ids_by_window = defaultdict(set)
    for item_id, window in windows.distinct().collect():
        ids_by_window[window].add(item_id)
    automaton = Automaton()
    for window, ids in ids_by_window.items():
        automaton.add_word(
            _to_scan_text(f"{window} ".encode()), (window.count(" ") + 1, ids - {None})
        )
    automaton.make_automaton()
    broadcast = windows.sparkSession.sparkContext.broadcast(
        automaton if ids_by_window else None
    )
    return apply_text_udf(
        partial(_scan, broadcast), _HITS_SCHEMA, "text", *earlier
    ).alias("hits")


def _to_scan_text(spaced_words: bytes) -> str:
    """Decode one character per byte, prepending a space so every word has one on both sides."""
    return (b" " + spaced_words).decode("latin-1")


def _scan(
    shared: Broadcast, texts: Sequence[bytes], earlier: Sequence = ()
) -> pa.Array:
    words = Words(texts, ALPHANUMERIC_TABLE)
    spans = defaultdict(list)
    item_ids = defaultdict(set)
    for doc_idx, doc_hits in enumerate(earlier):
        for hits in doc_hits or ():
            spans[doc_idx] += [
                (span["first_word"], span["end_word"]) for span in hits["spans"]
            ]
            item_ids[doc_idx].update(hits["item_ids"])

    matches = shared.value.iter(_to_scan_text(words.spaced)) if shared.value else ()
    for end_offset, (length, ids) in matches:
        end = words.offsets.searchsorted(end_offset)
        doc_idx = int(words.bounds.searchsorted(end)) - 1
        end = int(end - words.bounds[doc_idx])
        # Texts are concatenated for scanning, so skip matches that start in a previous document.
        if end >= length:
            spans[doc_idx].append((end - length, end))
            item_ids[doc_idx] |= ids

    results = [(n_words, 0, [], []) for n_words in words.counts.tolist()]
    for doc_idx, doc_hits in spans.items():
        is_char_start = np.frombuffer(texts[doc_idx], np.uint8) & 0xC0 != 0x80
        offsets = lengths_to_offsets(is_char_start)[words.byte_ranges(doc_idx)]
        merged_spans = [
            (a, b, offsets[a, 0], offsets[b - 1, 1]) for a, b in merge_spans(doc_hits)
        ]
        n_hit = sum(end - start for start, end, *_ in merged_spans)
        results[doc_idx] = (
            words.counts[doc_idx],
            n_hit,
            sorted(item_ids[doc_idx]),
            merged_spans,
        )
    return pa.array(results, _HITS_ARROW_TYPE)
