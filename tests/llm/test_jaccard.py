"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import jaccard, jobs
from ledgerwatch.llm.jaccard import jaccard_components, jaccard_pairs
from ledgerwatch.llm.signatures import DenseClusterSignatures, ShingleSets, Signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_documents_df,
    prose,
    read_sample_texts,
    table,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold):
    similarities = {}
    for (a, set_a), (b, set_b) in combinations(sorted(sets.items()), 2):
        if (
            set_a
            and set_b
            and min(len(set_a), len(set_b))
            >= 0.99 * threshold * max(len(set_a), len(set_b))
        ):
            overlap = len(set_a & set_b)
            if Fraction(overlap, len(set_a) + len(set_b) - overlap) >= Fraction(
                str(threshold)
            ):
                similarities[a, b] = overlap / len(set_a | set_b)
    return similarities


def expected_rows(texts, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in brute_force_similar_pairs(sets, threshold):
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return sorted(
        (doc_id, len(sets[doc_id]), min(component))
        for doc_id, component in components.items()
    )


def actual_rows(result_df):
    return sorted(
        map(tuple, result_df.select("doc_id", "n_shingles", "component_id").collect())
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for n_words in (8, 12, 20, 45, 100, 400, 30_000):
        original = prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, round(n_words * edit_rate))
            for edit_rate in (0, 0, 0.01, 0.02, 0.03, 0.05)
        ]
    chain = [prose(rng, 200)]
    cluster_base = prose(rng, 150)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts += chain + [
        apply_random_edits(rng, cluster_base, rng.randrange(5)) for _ in range(120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(3, 0.9, 3000), (5, 0.8, 1_000_000)]
)
def test_components_match_brute_force(spark, texts, width, threshold, block_shingles):
    result_df = jaccard_components(
        create_documents_df(spark, texts),
        width,
        threshold,
        block_shingles,
        shard_bytes=200_000,
    )
    assert actual_rows(result_df) == expected_rows(
        dict(enumerate(texts)), width, threshold
    )


def test_pairs_of_distinct_shingle_sets_match_brute_force(spark, texts):
    pairs_df, membership_df = jaccard_pairs(
        create_documents_df(spark, texts), block_shingles=10_000
    )
    class_by_doc = {row.doc_id: row.class_id for row in membership_df.collect()}
    sets = {doc_id: shingles(text, 5) for doc_id, text in enumerate(texts)}
    assert all(
        class_by_doc[a]
        == min(b for b in sets if b == a or sets[a] and sets[a] == sets[b])
        for a in sets
    )
    expected = brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in class_by_doc.values()}, 0.8
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_sample_documents_match_brute_force(spark, small_dir):
    assert actual_rows(jobs.similar_documents(spark, small_dir)) == expected_rows(
        read_sample_texts(small_dir), 3, 0.9
    )


def signature_candidate_pairs(sets, threshold):
    bands = Signatures.in_both_bands(sets, threshold)
    signature_counts = Counter(np.concatenate([band.values for band in bands]).tolist())
    buckets = defaultdict(set)
    for band in bands:
        selected = band.worth_joining(
            np.array(
                [signature_counts[signature] for signature in band.values.tolist()],
                np.int64,
            )
        )
        for signature, row in zip(
            band.values[selected].tolist(),
            band.row_of_each[selected].tolist(),
            strict=True,
        ):
            buckets[signature].add(row)
    return {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_pairs_at_threshold_share_a_signature(threshold):
    rng, sets = np.random.default_rng(2), []
    for union_size in [*range(1, 300), 2000, 5001]:
        values = rng.integers(2**64, size=union_size, dtype=np.uint64)
        max_diff = int(union_size * (1 - threshold))
        for n_exclusive in (0, max_diff // 2):
            sets += [
                values[n_exclusive:],
                values[: union_size - (max_diff - n_exclusive)],
            ]
    candidates = signature_candidate_pairs(
        ShingleSets(np.concatenate(sets), np.array([len(s) for s in sets])), threshold
    )
    assert candidates >= {(row, row + 1) for row in range(0, len(sets), 2)}


def test_shared_boilerplate_yields_few_candidates():
    rng = random.Random(3)
    boilerplate = prose(rng, 60)
    originals = [f"{boilerplate} {prose(rng, 140)}" for _ in range(500)]
    candidates = signature_candidate_pairs(
        ShingleSets.of(pa.array(originals * 2), 5), Fraction(4, 5)
    )
    assert 500 <= len(candidates) < 1500


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_trimmed_pairs_at_threshold_share_a_hosted_signature(threshold):
    rng, sets, sizes = np.random.default_rng(4), [], []
    for union_size in [*range(1, 300), 2000, 5001] * 3:
        values = rng.integers(2**64, size=union_size, dtype=np.uint64)
        max_diff = int(union_size * (1 - threshold))
        n_exclusive = rng.integers(max_diff + 1)
        sets += [
            values[rng.integers(n_exclusive + 1) : union_size - max_diff + n_exclusive]
        ]
        sets += [
            values[n_exclusive : union_size - rng.integers(max_diff - n_exclusive + 1)]
        ]
        sizes += [union_size - max_diff + n_exclusive, union_size - n_exclusive]
    trimmed = ShingleSets(np.concatenate(sets), np.array([len(s) for s in sets]))
    signatures = DenseClusterSignatures.of(
        trimmed, np.array(sizes), np.zeros(len(sets), np.int64), threshold
    )
    for row in range(0, len(sets), 2):
        mask_a = signatures.rows == row
        mask_b = signatures.rows == row + 1
        assert (
            set(signatures.values[mask_a])
            & set(signatures.values[mask_b])
            & set(signatures.values[(mask_a | mask_b) & signatures.is_hosted])
        )


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(3, 0.9, 1_000_000), (5, 0.8, 8000)]
)
def test_finds_sparse_matches_among_templated_documents(
    spark, width, threshold, block_shingles
):
    rng = random.Random(5)
    templates = [prose(rng, 200), prose(rng, 120)]
    docs = [
        apply_random_edits(rng, template, rng.choice([2, 3, 4, 4, 5]))
        for template in templates
        for _ in range(300)
    ]
    docs += [
        templates[0],
        *[apply_random_edits(rng, doc, rng.choice([1, 2, 3])) for doc in docs[::10]],
    ]
    rng.shuffle(docs)
    expected = expected_rows(dict(enumerate(docs)), width, threshold)
    assert 200 < len({component for _, _, component in expected}) < 600
    assert (
        actual_rows(
            jaccard_components(
                create_documents_df(spark, docs), width, threshold, block_shingles
            )
        )
        == expected
    )


def test_candidate_count_grows_subquadratically_for_templated_documents(
    spark, monkeypatch
):
    rng = random.Random(6)
    apply_to_tiles = jaccard.apply_to_tiles
    candidate_counts = Counter()

    def apply_to_tiles_spy(tiled_df, *args):
        for tile in (
            tiled_df.groupBy("leader", "low", "high")
            .pivot("is_active", [True, False])
            .count()
            .fillna(0)
            .collect()
        ):
            candidate_counts[n_docs] += (
                tile.true * (tile.true - 1) // 2 + tile.true * tile.false
            )
        return apply_to_tiles(tiled_df, *args)

    monkeypatch.setattr(jaccard, "apply_to_tiles", apply_to_tiles_spy)
    template = prose(rng, 200)
    for n_docs in (1000, 4000):
        jaccard_components(
            create_documents_df(
                spark, [apply_random_edits(rng, template, 4) for _ in range(n_docs)]
            ),
            3,
            0.9,
        )
    assert (
        candidate_counts[4000] < 7 * candidate_counts[1000]
        and candidate_counts[4000] < 4000**2 / 2
    )


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    rows = [
        (None, "a b c", 0),
        (None, "a b c", 0),
        (7, "a b c", 0),
        (7, "a b c", 0),
        (9, "A  b\nc", 0),
        (-3, None, 0),
    ]
    result_df = jaccard_components(
        table(spark, rows, "doc_id long, text string, component_id long")
    )
    expected = {
        (None, 1, None, None): 2,
        (7, 1, 7, 7): 2,
        (9, 1, 7, 7): 1,
        (-3, 0, -3, -3): 1,
    }
    assert Counter(map(tuple, result_df.collect())) == expected


def test_handles_empty_input(spark):
    assert jaccard_components(table(spark, [])).count() == 0
