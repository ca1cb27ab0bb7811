"""Tests for small-tree inference in gradient boosting hyperparameter search trials."""

import numpy as np
import pyarrow as pa
import pytest
from ledgerwatch.ml.trees import TreeBatch, build_tree_columns


def make_random_tree(rng, n_leaves):
    n_nodes, leaves = 2 * n_leaves - 1, [0]
    feature, left = np.full((2, n_nodes), -1)
    for child in range(1, n_nodes, 2):
        node = leaves.pop(rng.integers(len(leaves)))
        feature[node], left[node] = rng.integers(30), child
        leaves += [child, child + 1]
    node_stats = {
        name: rng.integers(1, 9, n_nodes) / 7 for name in ("threshold", "cover", "gain")
    }
    structure = {
        "feature": feature,
        "left": left,
        "right": left + 1,
        "size": [n_nodes],
        "output": [rng.integers(3)],
    }
    return {**structure, **node_stats, "value": rng.random(n_nodes)}


def sum_tree_predictions(trees, rows, max_depth=None, min_cover=0):
    sums = np.zeros((len(rows), 3))
    for tree in trees:
        for total, row in zip(sums, rows, strict=True):
            node = depth = 0
            while (
                tree["feature"][node] >= 0
                and depth != max_depth
                and tree["cover"][node] >= min_cover
            ):
                node = tree["left"][node] + (
                    row[tree["feature"][node]] > tree["threshold"][node]
                )
                depth = depth + 1
            total[tree["output"]] += tree["value"][node]
    return sums


@pytest.mark.parametrize("n_leaves", [1, 2, 8, 9, 32, 33, 64, 65, 128])
def test_small_trees_use_lookup_instead_of_traversal(n_leaves, monkeypatch):
    rng = np.random.default_rng(n_leaves)
    trees = [make_random_tree(rng, n) for n in [n_leaves] * 66 + [1]]
    rows = rng.choice([*np.arange(10) / 7, np.nan, np.inf, -np.inf], (150, 30))
    rows[:2] = [[np.inf], [np.nan]]
    monkeypatch.setattr(TreeBatch, "_walked", lambda *_: iter(()))
    assert np.array_equal(
        TreeBatch(pa.table(build_tree_columns(trees, 0))).sum_of_leaves(rows, 3),
        sum_tree_predictions(trees, rows),
    )
