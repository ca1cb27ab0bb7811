"""Tests for connected components and shortest paths, checked against breadth-first search."""

import random
from collections import defaultdict

import pytest

from ledgerwatch.operators import graph


def breadth_first_search(edges, targets):
    visited = frontier = {node: (0, node) for node in targets}
    while frontier:
        candidates = defaultdict(list)
        for source, destination in edges:
            if destination in frontier and source not in visited:
                candidates[source].append(
                    (frontier[destination][0] + 1, frontier[destination][1])
                )
        frontier = {node: min(paths) for node, paths in candidates.items()}
        visited = visited | frontier
    return visited


def make_chain_edges(prefix, length):
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


@pytest.fixture
def passes(monkeypatch):
    """Record each call to `materialize_and_measure` to count passes over the edges."""
    calls = []
    original_measure = graph.materialize_and_measure
    monkeypatch.setattr(
        graph,
        "materialize_and_measure",
        lambda df, **metrics: calls.append(1) or original_measure(df, **metrics),
    )
    return calls


@pytest.mark.parametrize("edges_per_task", [16, graph.EDGES_PER_TASK])
def test_connected_components_converge_quickly_on_long_chains_and_stars(
    spark, passes, edges_per_task
):
    rng = random.Random(2)
    edges = (
        make_chain_edges("a", 300)
        + [("hub", f"spoke{n}") for n in range(200)]
        + [("loop", "loop")]
    )
    edges += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(90)]
    rng.shuffle(edges)
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges * 2, "a string, b string")
    for node, component_id in graph.connected_components(
        edges_df, edges_per_task
    ).collect():
        components[component_id].add(node)

    symmetric_edges = [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]
    assert sum(map(len, components.values())) == len({a for a, _ in symmetric_edges})
    assert all(
        nodes == set(breadth_first_search(symmetric_edges, [min(nodes)]))
        for nodes in components.values()
    )
    assert all(component_id == min(nodes) for component_id, nodes in components.items())
    assert len(passes) < 15


def test_shortest_paths_handle_chains_cycles_and_ties(spark, passes):
    rng = random.Random(8)
    edges = (
        make_chain_edges("a", 400)
        + make_chain_edges("ring", 6)
        + [("ring6", "ring0"), ("a7", "ring2"), ("a9", "a9"), ("a400", "a0")]
    )
    edges += (
        make_chain_edges("b", 4)
        + make_chain_edges("c", 4)
        + [("tie", "c0"), ("tie", "b0"), ("a100", "r3"), ("r5", None)]
    )
    edges += [(f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(230)]
    targets = ["a400", "b4", "c4", "r1", "r2", "r60", "unconnected"]
    result = graph.find_nearest_targets(
        spark.createDataFrame(edges, "source string, destination string"),
        spark.createDataFrame([(node,) for node in targets], "node string"),
    ).collect()
    expected = [
        (node, *path) for node, path in breadth_first_search(edges, targets).items()
    ]
    assert sorted(result) == sorted(expected)
    assert len(passes) < 25
