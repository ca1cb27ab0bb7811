"""Tests for nearest-neighbour search and class balancing, with a brute-force all-pairs reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from ledgerwatch.plans import datasets
from tests import made_up


def brute_force_neighbours(features, decimals=12):
    """Map each ID to a sorted list of (rounded distance, ID) pairs for all other IDs."""
    ids = list(features)
    matrix = np.array(list(features.values()), dtype=float)
    neighbours = {}
    for query_id, vector in zip(ids, matrix, strict=True):
        distances = np.linalg.norm(matrix - vector, axis=1).round(decimals)
        neighbours[query_id] = sorted(
            pair for pair in zip(distances, ids, strict=True) if pair[1] != query_id
        )
    return neighbours


def test_single_row_class_is_not_oversampled(spark, tmp_path):
    archive = [
        {**made_up.make_payment(n, amount=float(n)), "flag": "STR" if n == 0 else "Low"}
        for n in range(6)
    ]
    training_rows = datasets.balanced_training_set(
        spark, made_up.write_tables(tmp_path, audit_archive=archive)
    ).collect()
    assert sorted(row.row_id for row in training_rows) == [
        "TX0000",
        "TX0001",
        "TX0002",
        "TX0003",
    ]
