"""Clustering of 64-bit values by Hamming distance, using a binary trie self-join.

The join traverses node pairs, accumulates their Hamming distance, and prunes a pair as soon as it
exceeds ``max_distance``. A single trie allows no pruning near the root, so the bits are split into
``max_distance + prefix_blocks`` blocks. Two values within ``max_distance`` must match on at least
``prefix_blocks`` of them. One trie is built per combination, with those blocks as an exact-match
prefix. The subtries below the prefixes are independent, so Spark distributes them across tasks.

A subtrie that is too large for one task is expanded in Spark, level by level, until each node pair
fits. No values are dropped, and no task enumerates all pairs within a group.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit

from plantlake.llm.words import slice_by_size
from plantlake.operators.components import label_components
from plantlake.operators.joins import join_lookups
from plantlake.operators.sets import union_all
from plantlake.session import materialize

BITS = 64
BITS_PER_DESCENT = 4
TYPICAL_LEAVES = 100

# These two limits bound per-task memory usage.
LEAVES_PER_FOREST = 1 << 16
PAIRS_PER_BATCH = 1 << 18

_NODE_PAIR = "struct(lead, differing, least(node, node ^ differing) AS node) AS pair"


def find_spanning_edges(
    df: DataFrame,
    max_distance: int,
    prefix_blocks: int | None = None,
    max_leaves: int = 100_000,
) -> DataFrame:
    """Return edges (``src``, ``dst``) that span each connected component of similar values.

    Two values are similar if their Hamming distance is at most ``max_distance``. ``df`` must have a
    unique bigint ``value`` column, and is read more than once. No task receives a node pair with
    more than ``max_leaves`` values. Increasing ``prefix_blocks`` shuffles more copies of each value
    but produces smaller subtries. By default it scales with the number of values, keeping the work
    per value roughly constant. The result does not depend on either setting.
    """
    prefix_blocks = prefix_blocks or choose_prefix_blocks(df.count(), max_distance)
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in _prefix_masks(max_distance, prefix_blocks)
        )
    )
    # Each row assigns a value to the pair formed by its own node and ``node ^ differing``.
    rows = df.select("value", explode(masks).alias("lead"), expr("0L AS differing"))
    within_limit = []
    for depth in range(0, BITS + 1, BITS_PER_DESCENT):
        visited_mask = col("lead").bitwiseOR(_to_signed_int64(-1 << (BITS - depth)))
        node = visited_mask.bitwiseAND(col("value"))
        rows = rows.withColumn("node", node).selectExpr("*", _NODE_PAIR)
        oversized = materialize(
            rows.groupBy("pair").count().filter(f"count > {max(max_leaves, 2)}")
        )
        if oversized.isEmpty():
            within_limit.append(rows)
            break
        with_counts = materialize(join_lookups(rows, "value", pair=oversized))
        within_limit.append(with_counts.filter("count IS NULL").drop("count"))
        rows = _expand_node_pairs(
            with_counts.filter("count IS NOT NULL"), depth, max_distance
        )

    pairs = (
        union_all(within_limit)
        .groupBy("pair")
        .agg(
            collect_list("value").alias("leaves"),
            expr("min(node) < max(node) AS two_nodes"),
        )
        .filter("if(pair.differing = 0, size(leaves) > 1, two_nodes)")
        .select("leaves", "two_nodes")
    )
    return pairs.mapInArrow(
        partial(_join_batches, max_distance), "src bigint, dst bigint"
    )


def choose_prefix_blocks(n_values: int, max_distance: int) -> int:
    """Return the fewest prefix blocks giving ``TYPICAL_LEAVES`` per subtrie for uniform values."""
    n_bits = log2(max(n_values / TYPICAL_LEAVES, 1))
    return max(ceil(max_distance * n_bits / (BITS - n_bits)), 1)


class TrieForest:
    """A forest of path-compressed binary tries, one per group of distinct values.

    Leaves are numbered first, in input order, which must be sorted by group and value. The branch
    node between leaves ``i`` and ``i + 1`` has index ``len(values) + i``. Each node stores its
    ``first`` and ``last`` leaf, and a ``varying`` mask of the bits that differ among its leaves.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray) -> None:
        n = len(values)
        self.values = values
        self.first = np.tile(np.arange(n), 2)
        self.last = np.tile(np.arange(n), 2)
        self.children = np.zeros((2, 2 * n), np.int64)
        self.varying = np.zeros(2 * n, np.uint64)

        splits = np.flatnonzero(groups[1:] == groups[:-1])
        self.forks = n + splits
        differences = values[splits] ^ values[splits + 1]
        levels = np.searchsorted(
            1 << np.arange(BITS, dtype=np.uint64), differences, "right"
        )
        node_by_start = np.arange(n)
        node_by_end = np.arange(n)
        for level in np.unique(levels):
            idx = splits[levels == level]
            nodes = n + idx
            left = node_by_end[idx]
            right = node_by_start[idx + 1]
            self.children[:, nodes] = left, right
            self.first[nodes], self.last[nodes] = self.first[left], self.last[right]
            diff_bits = values[idx] ^ values[idx + 1]
            self.varying[nodes] = self.varying[left] | self.varying[right] | diff_bits
            node_by_start[self.first[nodes]] = node_by_end[self.last[nodes]] = nodes
        self.roots = node_by_start[np.flatnonzero(np.diff(groups, prepend=-1))]

    def connect(self, branch_nodes: np.ndarray, max_distance: int) -> np.ndarray:
        """Join the left and right subtries of each branch node.

        Returns each leaf's component label, which is the lowest leaf index in its component.
        """
        labels = run_ids = np.arange(len(self.values))
        stack = [self.children[:, branch_nodes]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > PAIRS_PER_BATCH:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            first, last = self.first[pairs], self.last[pairs]
            varying_bits = np.bitwise_or(*self.varying[pairs])
            min_distance = np.bitwise_count(
                np.bitwise_xor(*self.values[first]) & ~varying_bits
            )
            # Prune pairs that are already in the same component, which keeps dense groups cheap.
            connected = np.equal(*labels[first]) & (
                run_ids[first] == run_ids[last]
            ).all(axis=0)
            is_candidate = (min_distance <= max_distance) & ~connected

            edges = pairs[:, is_candidate & (varying_bits == 0)]
            if edges.size:
                labels = label_components(*labels[edges], len(labels))[labels]
                run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
            unresolved = pairs[:, is_candidate & (varying_bits != 0)]
            if unresolved.size:
                stack.append(self._opened(*unresolved))
        return labels

    def _opened(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Expand the node in each pair that branches closer to the root into its two children."""
        is_higher = self.varying[left] >= self.varying[right]
        higher = np.where(is_higher, left, right)
        lower = np.where(is_higher, right, left)
        return np.stack([self.children[:, higher].ravel(), np.tile(lower, 2)])


def _join_batches(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(
            batch["leaves"].value_lengths().to_numpy(), LEAVES_PER_FOREST
        )
    )
    for batch in sub_batches:
        groups = batch["leaves"].value_parent_indices().to_numpy()
        values = batch["leaves"].flatten().to_numpy().view(np.uint64)
        tries = TrieForest(values[np.lexsort((values, groups))], groups)
        # A self-join starts at every branch node. Two distinct nodes are the children of one root,
        # so their join starts only at that root.
        two_nodes = batch["two_nodes"].to_numpy(zero_copy_only=False)
        self_joins = tries.forks[~two_nodes[groups[tries.first[tries.forks]]]]
        labels = tries.connect(
            np.concatenate([self_joins, tries.roots[two_nodes]]), max_distance
        )
        src = np.flatnonzero(labels != np.arange(len(labels)))
        signed = tries.values.view(np.int64)
        yield pa.record_batch({"src": signed[src], "dst": signed[labels[src]]})


def _expand_node_pairs(rows: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Expand node pairs into the descendant pairs that remain within ``max_distance``."""
    shift = BITS - depth - BITS_PER_DESCENT
    flips = [
        lit(_to_signed_int64(bits << shift)).cast("bigint")
        for bits in range(1 << BITS_PER_DESCENT)
    ]
    return (
        rows.withColumn("flip", explode(array(*flips)))
        .filter(f"flip & lead = 0 AND bit_count(differing | flip) <= {max_distance}")
        .selectExpr("value", "lead", "differing | flip AS differing")
    )


def _prefix_masks(max_distance: int, prefix_blocks: int) -> list[int]:
    """Return the bit mask of each trie's exact-match prefix."""
    n_blocks = max_distance + prefix_blocks
    blocks = [
        sum(1 << bit for bit in range(n, BITS, n_blocks)) for n in range(n_blocks)
    ]
    return [
        _to_signed_int64(sum(subset)) for subset in combinations(blocks, prefix_blocks)
    ]


def _to_signed_int64(bits: int) -> int:
    """Interpret the lowest 64 bits as a signed integer (Spark's bigint)."""
    return (bits + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1)
