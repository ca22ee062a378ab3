"""Shortest paths from the root nodes of a directed edge list with the columns ``src`` and ``dst``.

A breadth-first search takes one Spark job per edge of the longest chain. Here chains are first
collapsed by pointer doubling, so the search takes one iteration per junction on a shortest path.
Every iteration is materialized to shared storage, and every join that a high-degree node could
skew uses ``join_lookups``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from plantlake.operators.joins import join_lookups
from plantlake.operators.sets import union_all
from plantlake.session import materialize


def compute_distance_from_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its nearest root (``head``) and its ``distance`` from that root.

    A root is a node with no incoming edges. Ties go to the smallest root. Both columns are null
    for a node that is unreachable from any root. Self-loops are ignored.
    """
    edges = materialize(edges.filter("src <> dst").select("src", "dst").distinct())
    nodes = materialize(
        edges.selectExpr("stack(2, dst, src, src, NULL) AS (node, parent)")
        .groupBy("node")
        .agg(
            count("parent").alias("n_parents"),
            array(F.min("parent"), F.max("parent")).alias("outer_parents"),
        )
    )
    shortcuts = _collapse_chains(edges, nodes)

    # Iterate over roots and junctions only. One final relaxation resolves the remaining nodes.
    origins = shortcuts.selectExpr("origin AS dst", "true AS leads_on").distinct()
    junction_edges = materialize(
        join_lookups(shortcuts, "edge", dst=origins).filter("leads_on")
    )
    roots = nodes.filter("n_parents = 0")
    best_paths = roots.selectExpr(
        "node", "struct(0L AS distance, node AS head) AS path", "true improved"
    )
    while not (frontier := best_paths.filter("improved")).isEmpty():
        best_paths = materialize(_relax_edges(best_paths, frontier, junction_edges))
    shortest_paths = _relax_edges(
        union_all([nodes.select("node"), best_paths]), best_paths, shortcuts
    )
    return shortest_paths.select("node", "path.distance", "path.head")


def _relax_edges(
    best_paths: DataFrame, frontier: DataFrame, shortcuts: DataFrame
) -> DataFrame:
    """Extend the frontier's paths by one shortcut edge, and keep each node's shortest ``path``."""
    candidate_paths = (
        join_lookups(
            shortcuts, "edge", origin=frontier.selectExpr("node AS origin", "path")
        )
        .filter("path IS NOT NULL")
        .selectExpr(
            "dst AS node",
            "struct(path.distance + hops AS distance, path.head) AS offer",
        )
    )
    return (
        union_all([best_paths, candidate_paths])
        .groupBy("node")
        .agg(expr("min(path) AS known"), expr("min(least(path, offer)) AS shortest"))
        .selectExpr(
            "node", "shortest AS path", "shortest IS DISTINCT FROM known AS improved"
        )
    )


def _collapse_chains(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Trace each edge back to its upstream root or junction (``origin``), counting the ``hops``.

    A shortest path never backtracks. So if an edge's source has exactly one parent other than the
    edge's own target, its predecessor edge is known, even on bidirectional chains.
    """
    other_parents_sql = "array_remove(array_distinct(outer_parents), dst)"
    segments = materialize(
        join_lookups(
            edges, "dst", src=nodes.withColumnRenamed("node", "src")
        ).selectExpr(
            "struct(src, dst) AS edge",
            "src AS origin",
            "1L AS hops",
            f"""CASE WHEN n_parents IN (1, 2) AND size({other_parents_sql}) = 1
                     THEN struct({other_parents_sql}[0] AS src, src AS dst) END AS previous""",
        )
    )
    prev_n_pending = 0
    while True:
        resolved = segments.filter("previous IS NULL")
        pending = segments.filter("previous IS NOT NULL")
        n_pending = pending.count()
        # If an iteration resolves no edge, only cycles that are unreachable from any root remain.
        if n_pending in (0, prev_n_pending):
            return resolved.select("edge", "origin", "edge.dst", "hops")
        predecessors = segments.selectExpr(
            "edge AS previous", "struct(origin, hops, previous) AS far"
        )
        doubled = join_lookups(pending, "edge", previous=predecessors).selectExpr(
            "edge", "far.origin", "hops + far.hops AS hops", "far.previous"
        )
        segments = materialize(resolved.unionByName(doubled))
        prev_n_pending = n_pending
