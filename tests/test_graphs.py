import random

import pyarrow as pa

from plantlake.operators import paths
from plantlake.operators.components import connected_components
from tests.support.compare import assert_same_rows


def make_path_edges(nodes):
    return list(zip(nodes, nodes[1:]))


def add_reverse_edges(edges):
    return edges + [(dst, src) for src, dst in edges]


def make_shuffled_names(prefix, n):
    return [f"{prefix}{k}" for k in random.Random(n).sample(range(n), n)]


def make_random_graph(seed):
    """Generate random edges with a hub, duplicates and self-loops, plus a rootless cycle with a leaf."""
    rng = random.Random(seed)
    sources = [rng.choice([0, *rng.sample(range(90), 4)]) for _ in range(110)]
    edges = [(f"{seed}n{source}", f"{seed}n{rng.randrange(90)}") for source in sources]
    return (
        edges
        + edges[:9]
        + make_path_edges(["c1", "c2", "c3", "c1"])
        + [("c2", "tail"), ("self", "self")]
    )


def create_edges_df(spark, edges):
    shuffled_edges = random.Random(0).sample(edges, len(edges))
    return spark.createDataFrame(pa.table(list(zip(*shuffled_edges)), ["src", "dst"]))


def expected_components(edges):
    members = {}
    for src, dst in (edge for edge in edges if edge[0] != edge[1]):
        smaller, larger = sorted(
            (members.setdefault(node, {node}) for node in (src, dst)), key=len
        )
        larger |= smaller
        members |= dict.fromkeys(smaller, larger)
    return [
        {"node": n, "component": min(members[n]), "size": len(members[n])}
        for n in members
    ]


def expected_distances(edges):
    children = {}
    for src, dst in (edge for edge in edges if edge[0] != edge[1]):
        children.setdefault(src, set()).add(dst)
        children.setdefault(dst, set())
    frontier = {
        root: (0, root) for root in set(children).difference(*children.values())
    }
    visited = {}
    while frontier:
        visited |= frontier
        candidates = [
            (child, (d + 1, root))
            for n, (d, root) in frontier.items()
            for child in children[n]
        ]
        frontier = {
            node: path
            for node, path in sorted(candidates, reverse=True)
            if node not in visited
        }
    columns = ("node", "distance", "head")
    return [
        dict(zip(columns, (node, *visited.get(node, (None, None)))))
        for node in children
    ]


def test_connected_components_on_random_graph(spark, at_scale):
    edges = make_random_graph(1) + make_random_graph(2) + make_random_graph(3)
    assert_same_rows(
        connected_components(create_edges_df(spark, edges)), expected_components(edges)
    )


def test_connected_components_on_long_path_across_batches(spark, at_scale):
    edges = make_path_edges(make_shuffled_names("a", 1500))
    assert_same_rows(
        connected_components(create_edges_df(spark, edges)), expected_components(edges)
    )


def test_distance_from_roots_on_random_graph(spark, at_scale):
    edges = make_random_graph(1) + make_random_graph(2) + make_random_graph(3)
    assert_same_rows(
        paths.compute_distance_from_roots(create_edges_df(spark, edges)),
        expected_distances(edges),
    )


def test_long_paths_converge_in_few_iterations(spark, monkeypatch):
    one_way = make_shuffled_names("a", 2000)
    two_way = make_shuffled_names("b", 1000)
    edges = (
        make_path_edges(one_way)
        + add_reverse_edges(make_path_edges(two_way))
        + [("x", two_way[0]), ("w", two_way[-2])]
    )
    calls, materialize = [], paths.materialize
    monkeypatch.setattr(
        paths, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    assert_same_rows(
        paths.compute_distance_from_roots(create_edges_df(spark, edges)),
        expected_distances(edges),
    )
    assert len(calls) < 25
