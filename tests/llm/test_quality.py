"""Tests for the quality classifier: held-out accuracy, agreement with brute-force k-NN, and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import jobs
from ledgerwatch.llm.quality import (
    fit_knn_quality_model,
    fit_latent_basis,
    compute_term_features,
    with_quality_score,
)
from tests.llm.corpus import create_documents_df, prose, read_sample_table, table

LABELS_SCHEMA = "doc_id long, quality int"


def sample_text(rng, is_good, n_words=60):
    """Generate random prose, deliberately corrupted unless ``is_good`` is true."""
    return (
        prose(rng, n_words)
        if is_good
        else prose(rng, n_words).upper().replace(" ", "$$ ")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    docs_df = create_documents_df(
        spark, [*(sample_text(rng, n % 3) for n in range(90)), None, " "]
    )
    labels = [*((n, int(n % 3 > 0)) for n in range(200)), (None, 1), (4, None), (5, 7)]
    return fit_knn_quality_model(
        docs_df.union(docs_df), table(spark, labels, LABELS_SCHEMA), max_examples=60
    )


def test_accuracy_on_held_out_sample_documents(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(small_dir, "labels").to_pylist()
    }
    rows = jobs.quality_scores(spark, small_dir).collect()
    assert len(rows) == len(read_sample_table(small_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.95


def test_latent_basis_captures_same_energy_as_truncated_svd(small_dir):
    features = compute_term_features(read_sample_table(small_dir)["text"])
    basis = fit_latent_basis(features, 64)
    singular_values = np.linalg.svdvals(features)
    assert basis.T @ basis == pytest.approx(np.eye(64), abs=1e-4)
    assert ((features @ basis) ** 2).sum() == pytest.approx(
        (singular_values[:64] ** 2).sum(), rel=1e-3
    )


def test_batched_scores_match_brute_force_knn(model):
    rng = random.Random(19)
    texts = pa.array(
        [
            f"{sample_text(rng, True, n % 40)} {sample_text(rng, False, 20)}"
            for n in range(600)
        ]
    )
    expected = []
    for vector in compute_term_features(texts).astype(np.float64) @ model.projection:
        cosines = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-cosines)[: model.n_neighbours]
        expected.append(
            np.average(
                model.labels[nearest], weights=(cosines / (1 - cosines))[nearest] ** 2
            )
        )
    assert 55 <= len(model.labels) <= 60 and any(
        0.1 < score < 0.9 for score in expected
    )
    assert model.scores(texts) == pytest.approx(expected, abs=1e-3)


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark, model):
    rng = random.Random(20)
    good_text = sample_text(rng, True)
    corrupt_tail_text = (
        f"{sample_text(rng, True, 5000)} {sample_text(rng, False, 90_000)}"
    )
    docs_df = table(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " \n"),
            (None, good_text),
            (None, good_text),
            (4, corrupt_tail_text),
        ],
    )
    scored_df = with_quality_score(docs_df.selectExpr("*", "'x' AS score"), model)
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0, 0, 0, 1, 1, 0]
    )


def test_knn_vote_includes_all_tied_neighbours(spark):
    docs_df = create_documents_df(spark, ["same text"] * 4)
    tied_model = fit_knn_quality_model(
        docs_df,
        table(spark, [(0, 0), (1, 1), (2, 1), (3, 1), (3, 1)], LABELS_SCHEMA),
        n_neighbours=1,
    )
    assert tied_model.scores(pa.array(["same text"])) == pytest.approx([0.75])


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = fit_knn_quality_model(
        create_documents_df(spark, ["words"]), table(spark, [], LABELS_SCHEMA)
    )
    assert [
        row.score
        for row in with_quality_score(
            create_documents_df(spark, ["words", None]), untrained_model
        ).collect()
    ] == [1, 0]
    assert (
        with_quality_score(create_documents_df(spark, []), untrained_model).collect()
        == []
    )
