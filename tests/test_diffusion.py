"""Tests for graph diffusion, checked against a direct solution of the linear system."""

import random

import numpy as np
import pytest

from ledgerwatch.operators import diffusion


@pytest.mark.parametrize("edges_per_task", [100, diffusion.EDGES_PER_TASK])
def test_diffusion_matches_exact_solution_without_reshuffling_edges(
    spark, monkeypatch, capsys, edges_per_task
):
    rng, n_nodes = random.Random(3), 300
    initial_values = np.array([rng.choice([0, 0, 0.25, 1]) for _ in range(n_nodes)])
    weights = np.zeros((n_nodes, n_nodes))
    for a, b in [
        *((0, n) for n in range(1, 250)),
        *(rng.sample(range(290), 2) for _ in range(150)),
    ]:
        weights[a, b] = weights[b, a] = 10 ** rng.uniform(-2, 6)
    nodes_df = spark.createDataFrame(
        list(enumerate(initial_values.tolist())), "node long, own double"
    )
    edge_rows = [(a, b, float(weights[a, b])) for a, b in np.argwhere(weights).tolist()]
    edges_df = spark.createDataFrame(
        edge_rows, "node long, neighbour long, weight double"
    )

    original_measure = diffusion.materialize_and_measure
    monkeypatch.setattr(
        diffusion,
        "materialize_and_measure",
        lambda df, **metrics: df.explain() or original_measure(df, **metrics),
    )
    result = sorted(
        diffusion.diffuse(nodes_df, edges_df, 0, 1e-7, edges_per_task).collect()
    )

    with_self_loops = weights + np.diag(~weights.any(axis=1))
    expected = np.linalg.solve(
        2 * np.eye(n_nodes)
        - with_self_loops / with_self_loops.sum(axis=1, keepdims=True),
        initial_values,
    )
    assert [row.value for row in result] == pytest.approx(expected, rel=0, abs=1e-7)
    assert [row.n_neighbours for row in result] == np.count_nonzero(
        weights, axis=1
    ).tolist()
    last_plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    plan_above_edge_scan = last_plan[: last_plan.index("InMemoryTableScan")].split(
        "FlatMapCoGroupsInArrow"
    )[-1]
    assert "Exchange" not in plan_above_edge_scan
