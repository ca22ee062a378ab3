"""Connected components of an edge list with the columns ``src`` and ``dst``.

Production data forms long chains, so label propagation would need one Spark job per edge of the
longest chain. This module uses randomised contraction instead (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020): every node merges into the lowest-hashed node
that it is known to be connected to, which shrinks the graph by a constant factor per iteration.

Each task also resolves the components within its own batch of edges, so merges are not limited to
direct neighbours. When connected edges are co-located, the first iteration does most of the work.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from plantlake.operators.joins import join_lookups
from plantlake.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's smallest node (``component``) and ``size``.

    Edges are treated as undirected and self-loops are ignored. The result is exact and independent
    of edge order, but the algorithm converges faster when adjacent edges are close together.
    """
    root_mappings = []
    star_edges = _contract_local_components(edges.filter("src <> dst"), seed=0)
    for seed in count():
        root_expr = expr(f"min_by(hub, xxhash64({seed}, hub)) AS root")
        root_mappings.append(materialize(star_edges.groupBy("node").agg(root_expr)))
        contracted_edges = join_lookups(
            star_edges,
            struct("node", "hub"),
            node=root_mappings[-1].toDF("node", "src"),
            hub=root_mappings[-1].toDF("hub", "dst"),
        )
        star_edges = _contract_local_components(
            contracted_edges.filter("src <> dst").select("src", "dst").distinct(),
            seed + 1,
        )
        if star_edges.isEmpty():
            break

    # Compose the mappings in reverse, smallest graph first, to resolve each node's final root.
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined_df = join_lookups(mapping, "node", root=roots.toDF("root", "final"))
        roots = materialize(
            joined_df.selectExpr("node", "coalesce(final, root) AS root")
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookups(roots, "node", root=components).drop("root")


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hashed node (``hub``) reachable within its batch of edges."""
    node_type = edges.schema["src"].dataType.simpleString()
    hash_exprs = [
        f"xxhash64({seed}, {endpoint}) AS {endpoint}_hash"
        for endpoint in ("src", "dst")
    ]
    hashed_edges = edges.selectExpr("src", "dst", *hash_exprs)
    return materialize(
        hashed_edges.mapInArrow(_contract_batches, f"node {node_type}, hub {node_type}")
    )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = pa.concat_arrays([batch["src"], batch["dst"]])
        hash_order = np.argsort(np.concatenate([batch["src_hash"], batch["dst_hash"]]))
        # Nodes are indexed in hash order, so the lowest index in a component is its hub.
        nodes = endpoints.take(hash_order).dictionary_encode()
        node_indices = np.empty(len(endpoints), dtype=np.int64)
        node_indices[hash_order] = nodes.indices
        hub_indices = label_components(
            *node_indices.reshape(2, -1), len(nodes.dictionary)
        )
        yield pa.record_batch(
            {"node": nodes.dictionary, "hub": nodes.dictionary.take(hub_indices)}
        )


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node of an in-memory graph with the lowest node index in its component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
