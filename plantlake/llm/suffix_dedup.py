"""Exact substring deduplication of long passages, using a sparse suffix array.

A full suffix array (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022)
has an entry for every position. This one keeps only the suffixes that start at a *minimiser*: the
n-gram of ``anchor_words`` words with the lowest hash in a window of ``min_words`` words. Selection
depends only on the window's contents, so every occurrence of a window selects the same offset. No
duplicates are missed, even though only about one suffix in twenty is indexed.

1. Compute each document's minimisers, and drop those whose anchor is unique in the corpus.
2. Extract and sort the remaining suffixes, with the context their windows cover on either side.
3. Extend matches to the right by comparing adjacent suffixes, then to the left one word at a time.
   Any window shared by multiple suffixes is a duplicate.
4. Salt frequent anchors across tasks. Each task resolves its local duplicates and forwards only its
   first occurrence of each window, which is compared across tasks by a 128-bit hash.

The texts are shuffled once, by document, and that shuffle is reused for both suffix extraction and
duplicate removal.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    greatest,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from plantlake.llm.columns import ROW_KEY, apply_text_udf, row_key
from plantlake.llm.words import Words, as_bytes, chunk_by_bytes, merge_spans
from plantlake.operators.joins import join_lookups
from plantlake.session import materialize

MIN_SUFFIXES_PER_SALT = 200

# Positions are zero-based word offsets within a document. A suffix starts at ``position``, and the
# windows that selected it cover the half-open range from ``start`` to ``end``.
_POSITION_FIELDS = ["start", "position", "end"]
_SUFFIX_SCHEMA = "anchor bigint, start bigint, position bigint, end bigint"
_SPAN_SCHEMA = "start bigint, end bigint, is_later boolean"
_KEY_SCHEMA = "key_id bigint, key_hash bigint"
_EXTRACTED_SUFFIX_SCHEMA = f"{_KEY_SCHEMA}, anchor bigint, n_alike bigint, position bigint, before binary, suffix binary"
_MATCH_SCHEMA = (
    f"{_KEY_SCHEMA}, {_SPAN_SCHEMA}, is_repeat boolean, anchor bigint, window bigint"
)
_RESULT_SCHEMA = (
    "text string, n_words bigint, n_repeated_words bigint, n_removed_words bigint, "
    "removed array<struct<first_word bigint, end_word bigint>>"
)
_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        **dict.fromkeys(["n_words", "n_repeated_words", "n_removed_words"], pa.int64()),
        "removed": pa.list_(
            pa.struct(dict.fromkeys(["first_word", "end_word"], pa.int64()))
        ),
    }
)
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that repeats an earlier one word for word.

    "Earlier" means in a document with a smaller ``doc_id`` (nulls last), or at a lower position in
    the same document. Words are split on ASCII whitespace. ``anchor_words`` affects only
    performance. Returns one row per input row:

    ``doc_id``, ``text``   the remaining text, otherwise unchanged; empty if the input is null
    ``n_words``            word count of the original text
    ``n_repeated_words``   words in a duplicated span, including its first occurrence
    ``n_removed_words``    words removed; ``removed`` lists their half-open spans

    Rows with the same id and text count as one document and get the same result. Different texts
    with the same id are ordered by hash. Other columns are ignored; empty input gives empty output.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts = docs.select("doc_id", *row_key(), make_valid_utf8("text").alias("text"))
    selection = apply_text_udf(
        partial(_select_suffixes, min_words, anchor_words),
        f"suffixes array<struct<{_SUFFIX_SCHEMA}>>, echoes array<struct<{_SPAN_SCHEMA}>>",
        "text",
    )
    selected = materialize(
        texts.select(*ROW_KEY, selection.alias("own")).select(*ROW_KEY, "own.*")
    )

    matches = (
        texts.join(
            _with_shared_anchor(selected.select(*ROW_KEY, inline("suffixes"))), ROW_KEY
        )
        .mapInArrow(_extract_suffixes, _EXTRACTED_SUFFIX_SCHEMA)
        .repartition("anchor", _salt())
        .sortWithinPartitions("anchor", "suffix")
        .mapInArrow(partial(_compare_adjacent_suffixes, min_words), _MATCH_SCHEMA)
    )
    spans = (
        _resolve_matches(matches)
        .unionByName(selected.select(*ROW_KEY, inline("echoes")))
        .groupBy(*ROW_KEY)
        .agg(
            collect_set(array("start", "end", col("is_later").cast("int"))).alias(
                "spans"
            )
        )
    )
    result = apply_text_udf(_remove_spans, _RESULT_SCHEMA, "text", "spans").alias(
        "result"
    )
    return (
        texts.join(spans, ROW_KEY, "left")
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )


def _with_shared_anchor(suffixes: DataFrame) -> DataFrame:
    """Collect each document's ``suffixes`` whose anchor frequency (``n_alike``) is at least 2."""
    anchor_counts = suffixes.groupBy("anchor").agg(count("*").alias("n_alike"))
    shared_anchors = materialize(anchor_counts.filter("n_alike > 1"))
    return (
        join_lookups(suffixes, struct(*ROW_KEY, "position"), anchor=shared_anchors)
        .filter("n_alike IS NOT NULL")
        .groupBy(*ROW_KEY)
        .agg(
            collect_set(struct("anchor", "n_alike", *_POSITION_FIELDS)).alias(
                "suffixes"
            )
        )
    )


def _salt() -> Column:
    """Salt hot anchors so sqrt(count) bounds both bucket size and forwarded first occurrences."""
    n_salts = ceil(
        col("n_alike") / greatest(sqrt("n_alike"), lit(MIN_SUFFIXES_PER_SALT))
    )
    return pmod(xxhash64(*ROW_KEY, "position"), n_salts)


def _resolve_matches(matches: DataFrame) -> DataFrame:
    """Compare unresolved windows across tasks and return the duplicated spans."""
    location = struct(*ROW_KEY, "start")
    # Locally resolved spans have a null window hash, so partition them by location instead.
    window_spec = Window.partitionBy(
        "window", "anchor", when(isnull("window"), location)
    )
    first = F.min(location).over(window_spec)
    last = F.max(location).over(window_spec)
    resolved = matches.withColumns(
        {
            "is_later": col("is_later") | (location > first),
            "is_repeat": col("is_repeat") | (first < last),
        }
    )
    return resolved.filter("is_repeat").select(*ROW_KEY, "start", "end", "is_later")


def _select_suffixes(
    min_words: int, anchor_words: int, texts: Sequence[bytes]
) -> pa.Array:
    words = Words(texts)
    hash_spans = _make_span_hasher(words)
    word_doc_idx = words.owners()
    anchor_starts = np.arange(max(len(words) - anchor_words + 1, 0))
    anchor_hashes = hash_spans(anchor_starts, anchor_starts + anchor_words)

    windows = words.window_starts(min_words)
    minimisers = _leftmost_minima(anchor_hashes, min_words - anchor_words + 1)[windows]
    is_first = np.diff(minimisers, prepend=-1) != 0
    is_last = np.diff(minimisers, append=-1) != 0
    start, position, end = (
        windows[is_first],
        minimisers[is_first],
        windows[is_last] + min_words,
    )

    # Periodic text, such as a single repeated word, yields runs of identical suffixes. These
    # consecutive duplicates (the ``echoes`` field) are already known to match, so skip the sort.
    hashes = hash_spans(start, end)
    doc_idx = word_doc_idx[start]
    repeat_idx = 1 + np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    )
    candidate_idx = np.delete(np.arange(len(start)), repeat_idx)
    run_first = repeat_idx[np.diff(repeat_idx, prepend=-1) > 1]
    run_last = repeat_idx[np.diff(repeat_idx, append=len(start) + 1) > 1]
    # Emit two spans per run: one including the first occurrence, and one with only the later ones.
    first = np.stack([run_first - 1, run_first], axis=1).ravel()
    last = np.repeat(run_last, 2)
    start, position, end = (
        offset - words.bounds[doc_idx] for offset in (start, position, end)
    )

    def group_by_document(rows: np.ndarray, **fields: np.ndarray) -> pa.Array:
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        offsets = np.searchsorted(doc_idx[rows], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, entries)

    columns = {
        "suffixes": group_by_document(
            candidate_idx,
            anchor=anchor_hashes[minimisers[is_first][candidate_idx]].view(np.int64),
            start=start[candidate_idx],
            position=position[candidate_idx],
            end=end[candidate_idx],
        ),
        "echoes": group_by_document(
            first,
            start=start[first],
            end=end[last],
            is_later=np.arange(len(first)) % 2 == 1,
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _make_span_hasher(words: Words) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes polynomial hashes of word spans in O(1) per span."""
    powers, inverses = (
        np.cumprod(np.full(len(words), pow(_HASH_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(words.hashes() * powers)]
    )
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverses[starts]
    )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, by upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _extract_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in chunk_by_bytes(batch["text"])
    ):
        words, suffixes = Words(as_bytes(docs["text"])), docs["suffixes"].flatten()
        doc_idx = np.repeat(np.arange(len(docs)), docs["suffixes"].value_lengths())
        start, position, end = (
            words.offsets[words.bounds[doc_idx] + suffixes.field(name)].tolist()
            for name in _POSITION_FIELDS
        )
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_idx) for name in ROW_KEY},
                **{
                    name: suffixes.field(name)
                    for name in ("anchor", "n_alike", "position")
                },
                "before": pa.array(
                    [words.spaced[a:b] for a, b in zip(start, position)]
                ),
                "suffix": pa.array([words.spaced[a:b] for a, b in zip(position, end)]),
            }
        )


def _compare_adjacent_suffixes(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _SortedSuffixes(batch, min_words).matches()


class _SortedSuffixes:
    """A slice of the suffix array. Each window starts ``shift`` words before its suffix."""

    def __init__(self, batch: pa.RecordBatch, min_words: int) -> None:
        self.batch, self.min_words = batch, min_words
        passages = pc.binary_join_element_wise(batch["before"], batch["suffix"], b"")
        self.words = Words(as_bytes(passages))
        self.numbers = self.words.numbered()[0]
        self.n_before = pc.count_substring(batch["before"], " ").to_numpy()
        self.n_after = self.words.counts - self.n_before
        self.at = self.words.bounds[:-1] + self.n_before

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Yield locally confirmed duplicates, then windows that may also occur in other tasks."""
        exists, is_repeat, is_later = self._extend_left(self._common_prefixes())
        for mask, later in ((is_later, True), (is_repeat & ~is_later, False)):
            rows, run_bounds = np.nonzero(np.diff(mask, prepend=False, append=False))
            yield self._spans(rows[::2], run_bounds[1::2] - 1, run_bounds[::2], later)

        anchor_ids = self.batch["anchor"].dictionary_encode().indices.to_numpy()
        in_other_batches = (
            np.bincount(anchor_ids)[anchor_ids] < self.batch["n_alike"].to_numpy()
        )
        rows, shifts = np.nonzero(exists & ~is_later & in_other_batches[:, None])
        if len(rows):
            starts = self.at[rows] - shifts
            hashes = _make_span_hasher(self.words)(
                starts, starts + self.min_words
            ).view(np.int64)
            yield self._spans(rows, shifts, shifts, False, hashes)

    def _common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) array, in words, capped at ``min_words``."""
        lcp = np.zeros(len(self.at), np.int64)
        rows = np.arange(1, len(self.at))
        for offset in range(self.min_words):
            rows = rows[np.minimum(self.n_after[rows], self.n_after[rows - 1]) > offset]
            current = self.at[rows] + offset
            previous = self.at[rows - 1] + offset
            rows = rows[self.numbers[current] == self.numbers[previous]]
            lcp[rows] += 1
        return lcp

    def _extend_left(self, lcp: np.ndarray) -> np.ndarray:
        """Flag whether each (suffix, shift) window exists, is duplicated, and occurs earlier."""
        masks = np.zeros((3, len(self.at), self.n_before.max() + 1), bool)
        ranks, n = self._corpus_ranks(), len(self.at)
        rows = np.arange(n)
        left_ids = np.zeros(n, np.int64)
        for shift in range(masks.shape[2]):
            if shift:
                rows = rows[self.n_before[rows] >= shift]
                left_keys = (
                    left_ids[rows] * len(self.words)
                    + self.numbers[self.at[rows] - shift]
                )
                left_ids[rows] = np.unique(left_keys, return_inverse=True)[1]
            right_ids = np.cumsum(lcp < self.min_words - shift)
            valid = rows[self.n_after[rows] >= self.min_words - shift]
            keys, group_ids = np.unique(
                right_ids[valid] * n + left_ids[valid], return_inverse=True
            )
            min_rank = np.full(len(keys), n)
            max_rank = np.zeros(len(keys), np.int64)
            np.minimum.at(min_rank, group_ids, ranks[valid])
            np.maximum.at(max_rank, group_ids, ranks[valid])
            masks[0, valid, shift] = True
            masks[1, valid, shift] = (min_rank < max_rank)[group_ids]
            masks[2, valid, shift] = ranks[valid] > min_rank[group_ids]
        return masks

    def _corpus_ranks(self) -> np.ndarray:
        """Return each suffix's dense rank in corpus order. Duplicate rows get the same ranks."""
        sort_keys = np.stack(
            [self.batch[name].to_numpy() for name in (*ROW_KEY, "position")]
        )
        order = np.lexsort(sort_keys[::-1])
        ranks = np.zeros(len(order), np.int64)
        ranks[order[1:]] = np.cumsum(np.diff(sort_keys[:, order]).any(axis=0))
        return ranks

    def _spans(
        self,
        rows: np.ndarray,
        max_shift: np.ndarray,
        min_shift: np.ndarray,
        is_later: bool,
        unresolved_hashes: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        position = self.batch["position"].to_numpy()[rows]
        is_resolved = unresolved_hashes is None
        nulls = pa.nulls(len(rows), pa.int64())
        return pa.record_batch(
            {
                **{name: self.batch[name].take(rows) for name in ROW_KEY},
                "start": position - max_shift,
                "end": position - min_shift + self.min_words,
                "is_later": np.full(len(rows), is_later),
                "is_repeat": np.full(len(rows), is_resolved),
                "anchor": nulls if is_resolved else self.batch["anchor"].take(rows),
                "window": nulls if is_resolved else unresolved_hashes,
            }
        )


def _remove_spans(texts: Sequence[bytes], spans: Sequence[list | None]) -> pa.Array:
    words, results = Words(texts), []
    for doc_idx, (text, doc_spans) in enumerate(zip(texts, spans)):
        repeated = merge_spans((start, end) for start, end, _ in doc_spans or ())
        removed = merge_spans(
            (start, end) for start, end, is_later in doc_spans or () if is_later
        )
        if removed:
            # Remove each span along with its trailing whitespace.
            word_starts = np.append(words.byte_ranges(doc_idx)[:, 0], len(text))
            bounds = [0, *word_starts[np.ravel(removed)], len(text)]
            text = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        word_counts = (
            sum(end - start for start, end in merged) for merged in (repeated, removed)
        )
        results.append(
            (text, words.counts[doc_idx], *word_counts, list(map(tuple, removed)))
        )
    return pa.array(results, _RESULT_ARROW_TYPE)
