"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts that share most of their shingles get fingerprints with a small Hamming distance. Fingerprints
are deduplicated before comparison, so exact duplicates add no comparisons. Edges between similar
fingerprints come from :mod:`plantlake.llm.hamming_trie`, and each connected component is a group.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct
from xxhash import xxh64_intdigest

from plantlake.llm.columns import ROW_KEY, pack_rows, apply_text_udf, row_key
from plantlake.llm.hamming_trie import find_spanning_edges
from plantlake.llm.words import LOWERCASE_TABLE, Words, lengths_to_offsets
from plantlake.operators.components import connected_components
from plantlake.operators.joins import join_lookups
from plantlake.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash as a bigint: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle. A null text, or one with no words, has fingerprint 0.
    """
    return apply_text_udf(partial(_fingerprint_batch, shingle_words), "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``n_members`` for each input row.

    ``component_id`` is the smallest ``doc_id`` reachable through edges with a Hamming distance of
    at most ``max_distance``. It is null only if every id in the group is null. Texts with no words
    are near duplicates of each other. Duplicate rows each count as a member, and sharing an id
    does not connect two different texts. Other columns are ignored; empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    labelled, groups = _cluster_fingerprints(fingerprints, max_distance)
    joined = join_lookups(
        labelled.select("fingerprint", "group"), "fingerprint", group=groups
    )
    lookup = materialize(joined.select("fingerprint", "component_id", "n_members"))
    return join_lookups(fingerprints, "doc_id", fingerprint=lookup).select(
        "doc_id", *lookup.columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each group, with all its columns.

    Exactly one row is kept per group, even if ids or entire rows are duplicated.
    """
    _, groups = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    deduplicated = pack_rows(docs, *row_key()).dropDuplicates(ROW_KEY)
    return deduplicated.join(groups.select("keeper.*"), ROW_KEY, "left_semi").select(
        "row.*"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return materialize(docs.select("doc_id", *row_key(), fingerprint_col))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fingerprints labelled with their ``group``, and per-group aggregates."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("component_id"),
            count("*").alias("n_members"),
            F.min(struct(*ROW_KEY)).alias("keeper"),
        )
    )
    raw_edges = find_spanning_edges(
        distinct.selectExpr("fingerprint AS value"), max_distance
    )
    # Connected fingerprints tend to sort together, so range partitioning allows early contraction.
    edges = materialize(raw_edges).distinct().repartitionByRange("dst", "src")
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    labelled = materialize(
        join_lookups(distinct, "fingerprint", fingerprint=components)
        .withColumn("group", coalesce("component", "fingerprint"))
        .drop("component")
    )
    groups = labelled.groupBy("group").agg(
        F.min("component_id").alias("component_id"),
        F.sum("n_members").alias("n_members"),
        F.min("keeper").alias("keeper"),
    )
    return labelled, groups


def _fingerprint_batch(shingle_words: int, texts: Sequence[bytes]) -> pa.Array:
    words = Words(texts, LOWERCASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    doc_idx = np.repeat(np.arange(len(texts)), n_shingles)
    first_words = (
        np.arange(len(doc_idx))
        + (words.bounds - lengths_to_offsets(n_shingles))[doc_idx]
    )
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + widths[doc_idx]] - 1

    buffer = words.spaced
    ranges = zip(memoryview(starts), memoryview(ends))
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[a:b], HASH_SEED) for a, b in ranges), np.uint64
    )

    # Building a histogram of byte values takes an eighth of the work of counting individual bits.
    result = np.zeros((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            doc_idx * 256 + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        result[:, byte_idx] = np.packbits(
            2 * (histogram @ _BITS_OF_BYTE) > n_shingles[:, None]
        )
    return pa.array(result.view(np.int64).ravel())
