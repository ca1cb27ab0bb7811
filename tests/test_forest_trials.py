"""Tests for training forests and reusing their trees across hyperparameter search trials."""

import numpy as np
import pyarrow as pa
import pytest
from ledgerwatch.ml.trees import TreeSubset, TreeBatch, build_tree_columns
from tests.test_boosted_trials import sum_tree_predictions, make_random_tree


def to_nested_tuples(tree, node=0):
    children = [
        to_nested_tuples(tree, child_ids[node])
        for child_ids in (tree.left, tree.right)
        if tree.feature[node] >= 0
    ]
    node_fields = [
        tree[name][node] for name in ("feature", "threshold", "cover", "gain")
    ]
    return node_fields, tree.value[3 * node : 3 * node + 3], children


def count_spark_jobs(spark, job_group, action):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_batched_scoring_matches_per_trial_predictions():
    rng = np.random.default_rng(0)
    trees = [make_random_tree(rng, n) for n in (300, 5, 1, 129, 70, 400)]
    features = rng.random((90, 30)) * 1.3
    subsets = [
        TreeSubset(range(6)),
        TreeSubset(range(4), 3),
        TreeSubset(range(1, 6), None, 0.2),
        TreeSubset(range(6), 5, 0.3),
        TreeSubset(range(7, 9)),
    ]
    expected = np.hstack(
        [
            sum_tree_predictions(trees[ids.start : ids.stop], features, *pruning_args)
            for ids, *pruning_args in subsets
        ]
    )
    assert np.array_equal(
        TreeBatch(pa.table(build_tree_columns(trees, 0))).sums_of_parts(
            features, 3, subsets
        ),
        expected,
    )
