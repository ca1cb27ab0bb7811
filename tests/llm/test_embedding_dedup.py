"""Tests for near-duplicate vector detection, checked against the full cosine similarity matrix."""

from collections import Counter

import numpy as np
import pytest

from ledgerwatch.llm import embedding_dedup, jobs
from ledgerwatch.llm.embedding_dedup import (
    CrossPolytopeHash,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import read_sample_table, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def expected_rows(vectors):
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    component_ids = np.arange(len(vectors))
    while (
        component_ids
        != (min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1))
    ).any():
        component_ids = min_ids
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def actual_rows(spark, vectors, **options):
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    return sorted(
        map(tuple, find_near_duplicate_vectors(vectors_df, **options).collect())
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert (hadamard_transform(np.eye(8)) == np.kron(h2, np.kron(h2, h2))).all()


@pytest.mark.parametrize("block_rows", [16, 512])
def test_links_are_counted_once_regardless_of_block_size(spark, block_rows):
    rng = np.random.default_rng(16)
    base = normalize(rng.normal(size=(300, 48)))
    chain = [base[0]]
    for _ in range(15):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.97))
    cluster = rotate_to_cosine(rng, np.tile(base[1], (120, 1)), 0.99)
    neighbours = [
        rotate_to_cosine(rng, base[2:40], 0.97),
        rotate_to_cosine(rng, base[40:80], 0.9499),
        5 * base[80:90],
    ]
    vectors = rng.permutation(
        np.vstack([base, chain, cluster, cluster[:10], cluster[:5], *neighbours])
    )
    assert actual_rows(spark, vectors, block_rows=block_rows) == expected_rows(vectors)


def test_recall_at_threshold(spark):
    rng = np.random.default_rng(17)
    originals = normalize(rng.normal(size=(1500, 64)))
    rows = actual_rows(
        spark, np.vstack([originals, rotate_to_cosine(rng, originals, 0.950001)])
    )
    assert (
        all(row[2] % 1500 == row[0] % 1500 for row in rows)
        and np.mean([row[1] for row in rows]) > 0.99
    )


def test_larger_inputs_use_more_hashes_and_hash_tables():
    small, large = (
        CrossPolytopeHash.tuned(n, 64, 0.95, 0.999) for n in (10**3, 10**10)
    )
    assert large.n_hashes > small.n_hashes and small.n_tables < large.n_tables < 100


@pytest.fixture
def compared(monkeypatch):
    """Record the total number of candidate pairs across the tiles of each run."""
    apply_to_tiles = embedding_dedup.apply_to_tiles
    pair_counts = []

    def apply_to_tiles_spy(tiled_df, *args):
        tile_sizes_df = tiled_df.groupBy("leader", "low", "high").count()
        pair_counts.append(
            tile_sizes_df.selectExpr("nvl(sum(count * (count - 1) / 2), 0)").first()[0]
        )
        return apply_to_tiles(tiled_df, *args)

    monkeypatch.setattr(embedding_dedup, "apply_to_tiles", apply_to_tiles_spy)
    return pair_counts


def make_clustered_vectors(rng, n, cosine):
    return rotate_to_cosine(
        rng, np.tile(normalize(rng.normal(size=64)), (n, 1)), cosine
    )


@pytest.mark.parametrize("mean_cosine", [0.5, 0.7])
def test_anisotropic_vectors_yield_few_candidates_and_high_recall(
    spark, compared, mean_cosine
):
    for n in (2500, 10_000):
        rng = np.random.default_rng(18)
        vectors = make_clustered_vectors(rng, n, mean_cosine**0.5)
        rows = actual_rows(
            spark, np.vstack([vectors, rotate_to_cosine(rng, vectors[:300], 0.950001)])
        )
        assert np.mean([rows[n + i][2] == i for i in range(300)]) > 0.98
    assert compared[1] < 10 * compared[0] and compared[1] < 0.02 * 10_000**2 / 2


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark, compared):
    rows = actual_rows(
        spark, make_clustered_vectors(np.random.default_rng(19), 20_000, 0.995)
    )
    assert {row[2] for row in rows} == {0} and np.mean(
        [row[1] for row in rows]
    ) > 0.999 * 19_999
    assert max(row[1] for row in rows) == 19_999 and compared[0] < 20_000


def test_cosine_threshold_is_inclusive(spark):
    """The second vector has norm 20, so its cosine similarity to the first is exactly 19 / 20."""
    rows = actual_rows(
        spark,
        np.array([[1.0, 0, 0, 0, 0], [19, 6, 1, 1, 1], [19, -6, -1, -1, -1.000001]]),
    )
    assert rows == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]


def test_sample_embeddings_match_brute_force(spark, small_dir):
    vectors = np.array(
        read_sample_table(small_dir, "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert sorted(
        map(tuple, jobs.similar_embeddings(spark, small_dir).collect())
    ) == expected_rows(vectors)


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (None, [1.0, 1.0])]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA).selectExpr(
            "*", "1 AS leader", "2 AS n_links"
        )
    )
    singletons = Counter(
        (vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, None]
    )
    assert Counter(map(tuple, result_df.collect())) == singletons + Counter(
        {(20, 2, 20, True): 1, (21, 2, 20, False): 2}
    )


def test_signed_zeros_are_treated_as_equal(spark):
    result_df = find_near_duplicate_vectors(
        table(
            spark, [(1, [1.0, -0.0]), (2, [1.0, 0.0]), (3, [-0.0, 1.0])], VECTORS_SCHEMA
        )
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []
