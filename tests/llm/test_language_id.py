"""Tests for language identification: gradient checks, held-out accuracy and edge-case texts."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerwatch.llm import jobs, language_id
from ledgerwatch.llm.language_id import (
    LanguageTagger,
    BidirectionalRNN,
    TrainingSample,
    fit_tagger,
    with_language,
    with_language_spans,
)
from tests.llm.corpus import create_documents_df, read_sample_table, table

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"up": ["abc", "bcd", "cde", " "], "down": ["cba", "dcb", "edc", " "]}


def generate_text(language, n_syllables, seed=0):
    return "".join(random.Random(seed).choices(SYLLABLES[language], k=n_syllables))


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (i, generate_text(language, 80, i), language)
        for i in range(1, 30)
        for language in SYLLABLES
    ]
    rows += [(None, "abc", None), (0, None, "none"), (0, "1", "none")]
    return fit_tagger(table(spark, rows, LABELLED_DOCS_SCHEMA), n_steps=80)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    network = BidirectionalRNN(
        *(
            weights.astype(np.float64)
            for weights in BidirectionalRNN.random(3, 2, rng, n_inputs=3)
        )
    )
    windows = rng.integers(4, size=(5, 6))
    is_text = rng.random((5, 6)) < 0.8
    languages = rng.integers(3, size=5)

    def compute_perturbed_loss(weights, index, delta):
        weights[index] += delta
        target_probs = network.probabilities(windows)[:, languages, np.arange(5)]
        weights[index] -= delta
        return -np.log(target_probs.T[is_text]).mean()

    for weights, grad in zip(
        network, network.gradient(windows, is_text, languages), strict=True
    ):
        for index in np.ndindex(weights[:4].shape):
            numerical_grad = (
                compute_perturbed_loss(weights, index, 1e-6)
                - compute_perturbed_loss(weights, index, -1e-6)
            ) / 2e-6
            assert grad[index] == pytest.approx(numerical_grad, abs=1e-7)


def test_probabilities_match_bytewise_reference_implementation():
    network = BidirectionalRNN.random(3, 4, np.random.default_rng(4))
    window = list(b"any window")
    logits = np.zeros((len(window), 3))
    for direction, positions in enumerate(
        [range(len(window)), reversed(range(len(window)))]
    ):
        state = np.zeros(4)
        for pos in positions:
            input_proj = np.split(
                network.from_input[direction] @ network.embedding[window[pos]], 3
            )
            state_proj = np.split(network.from_state[direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-2 * (input_proj[gate] + state_proj[gate])))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            logits[pos] += network.to_language[direction] @ state
    expected = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    assert network.probabilities(np.array([window]))[..., 0] == pytest.approx(
        expected, abs=1e-5
    )


def test_training_batches_cover_every_window_of_sampled_documents(spark, monkeypatch):
    monkeypatch.setattr(language_id, "WINDOWS_PER_LOAD", 700)
    rows = [
        (1, "é" + generate_text("up", 30_000), "up"),
        (2, generate_text("down", 50), "down"),
    ]
    sample = TrainingSample.draw(
        table(spark, rows * 2, LABELLED_DOCS_SCHEMA), max_documents=10, seed=0
    )
    window_counts = Counter(
        (bytes(window[is_text]), list(sample.n_windows)[label])
        for batch in sample.batches(2, np.random.default_rng(0))
        for window, is_text, label in zip(*batch, strict=True)
    )
    texts = {lang: text.encode() for _, text, lang in rows}
    expected = [
        (text[start : start + 64], lang)
        for lang, text in texts.items()
        for start in range(0, len(text), 64)
    ]
    assert sample.n_loads > 1 and window_counts == Counter(expected * 2)


def test_training_sample_limits_documents_but_not_languages(spark):
    docs_df = table(
        spark,
        [(i, "text", f"language {i % 600}") for i in range(1200)],
        LABELLED_DOCS_SCHEMA,
    )
    assert (
        len(TrainingSample.draw(docs_df, max_documents=1200, seed=0).n_windows) == 600
    )
    assert (
        30
        < sum(TrainingSample.draw(docs_df, max_documents=50, seed=0).n_windows.values())
        <= 50
    )


def test_ties_are_broken_by_language_name(spark):
    zero_network = BidirectionalRNN(
        *map(np.zeros_like, BidirectionalRNN.random(2, 1, np.random.default_rng(0)))
    )
    assert with_language(
        create_documents_df(spark, ["words"]), LanguageTagger(("a", "b"), zero_network)
    ).first()[2:] == ("a", 0.5)


def test_held_out_accuracy_on_sample_documents(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(small_dir).to_pylist()
    }
    rows = jobs.document_languages(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_prediction_uses_full_text(spark, tagger):
    row = with_language(
        create_documents_df(
            spark, [generate_text("up", 20_000) + generate_text("down", 60_000)]
        ),
        tagger,
    ).first()
    assert tagger.languages == ("down", "up")
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.03))


def test_spans_split_at_language_boundary(spark, tagger):
    texts = [generate_text("up", 900)[:640] + generate_text("down", 900)[:700], None]
    rows = sorted(
        with_language_spans(create_documents_df(spark, texts), tagger).collect()
    )
    assert [list(map(tuple, row.lang_spans)) for row in rows] == [
        [(0, 640, "up"), (640, 1340, "down")],
        [],
    ]


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark, tagger):
    rows = [
        (1, None, "up"),
        (2, "", "up"),
        (3, "12 !?😀", "up"),
        *[(None, generate_text("down", 20), "up")] * 2,
    ]
    rows.append((4, "漢", None))
    docs_df = table(spark, rows, LABELLED_DOCS_SCHEMA).selectExpr(
        "*", "1 AS lang_pred", "'x' AS score"
    )
    predictions = with_language(docs_df, tagger).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0)] * 3
    assert (
        predictions[3].lang_pred == predictions[4].lang_pred == "down"
        and predictions[5].lang_pred in SYLLABLES
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_tagger = fit_tagger(table(spark, [], LABELLED_DOCS_SCHEMA))
    assert with_language(
        create_documents_df(spark, ["words"]), untrained_tagger
    ).first()[2:] == ("und", 0)
    assert (
        with_language(create_documents_df(spark, []), untrained_tagger).collect() == []
    )
