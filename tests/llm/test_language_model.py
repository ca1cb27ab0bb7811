"""Tests for the language model: exact counts, normalized probabilities, gradients and held-out improvement."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgerwatch.llm import jobs
from ledgerwatch.llm.language_model import LanguageModelConfig, score_documents
from ledgerwatch.llm.log_bilinear import LogBilinear
from tests.compare import assert_same_rows, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    create_documents_df,
    prose,
    run_named_sql,
    read_sample_table,
    table,
)


@pytest.fixture
def network():
    untrained = LogBilinear.unigram(
        1000 // np.arange(1, 61), context=2, dimension=4, seed=0
    )
    flat_weights = (
        np.random.default_rng(1)
        .normal(0, 0.5, len(untrained.weights.flat()))
        .astype(np.float32)
    )
    return replace(untrained, weights=untrained.weights.shaped(flat_weights))


@pytest.mark.parametrize("context", [(0, 0), (17, 3), (60, 60)])
def test_probabilities_sum_to_one(network, context):
    probabilities = np.exp(
        network.log_probabilities(np.tile(context, (60, 1)), np.arange(60))
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_contrastive_loss_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    contexts, symbols, noise = (
        rng.integers(60, size=shape) for shape in ((12, 2), (3, 4), (3, 17))
    )
    is_token = rng.random((3, 4)) < 0.8

    def compute_loss(flat_weights):
        weights = network.weights.shaped(flat_weights)
        logits = weights.predict(contexts)[1].reshape(
            3, 4, -1
        ) @ weights.outputs.T - np.log(8)
        target_logits = np.take_along_axis(logits, symbols[..., None], 2)
        shared_logits = np.take_along_axis(logits, noise[:, None], 2)
        return np.logaddexp(
            0,
            np.dstack(
                [-target_logits, -shared_logits[..., :1], shared_logits[..., 1:]]
            ),
        )[is_token].sum()

    flat_weights = network.weights.flat().astype(np.float64)
    gradient = np.zeros_like(network.weights.flat())
    network.add_gradient(
        network.weights.shaped(gradient),
        network.weights,
        contexts,
        symbols,
        is_token,
        noise,
    )
    numerical_gradient = [
        (compute_loss(flat_weights + step) - compute_loss(flat_weights - step)) / 2e-6
        for step in np.eye(len(flat_weights)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_learns_word_order(spark):
    rng = random.Random(11)
    sequences = [
        VOCABULARY[start : start + 60] for start in rng.choices(range(40), k=6000)
    ]
    texts = [
        " ".join(sequences[0]),
        " ".join(rng.sample(sequences[0], 60)),
        *map(" ".join, sequences[1:]),
    ]
    scores_df = score_documents(create_documents_df(spark, texts), col("doc_id") > 1)
    ordered, shuffled = scores_df.filter("NOT is_training").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_batched_scores_match_per_token_softmax(network):
    texts, (inputs, mixing, outputs) = [[5, 0, 59, 5], [7], [1, 2, 30]], network.weights
    class_mass = np.bincount(network.class_of, network.mass)
    expected = []
    for text in texts:
        for position, symbol in enumerate(text):
            context = [
                text[position - lag] if position >= lag else 60 for lag in (1, 2)
            ]
            exp_logits = np.exp(outputs @ [*(inputs[context].ravel() @ mixing)[:-1], 1])
            symbol_scores = exp_logits[:60] * network.mass
            class_scores = exp_logits[60:] * class_mass
            class_id = network.class_of[symbol]
            within_class_prob = (
                symbol_scores[symbol]
                / symbol_scores[network.class_of == class_id].sum()
            )
            expected.append(
                np.log(within_class_prob * class_scores[class_id] / class_scores.sum())
            )
    symbols = np.concatenate(texts)
    actual = network.log_probabilities(
        network.contexts(symbols, np.array([4, 1, 3])), symbols
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_scores_do_not_depend_on_shards_or_partitions(spark, configure):
    rng = random.Random(13)
    docs_df = create_documents_df(
        spark,
        [
            " ".join(VOCABULARY[start : start + 50])
            for start in rng.choices(range(40), k=1000)
        ],
    )
    config = LanguageModelConfig(n_rounds=1, copy_tokens=13_000)
    scores = []
    for n_partitions, shard_bytes in ((2, 2**26), (16, 50_000)):
        configure({"spark.sql.shuffle.partitions": n_partitions})
        rows = score_documents(
            docs_df.repartition(n_partitions), lit(True), config, shard_bytes
        ).collect()
        scores.append([row.score - row.base_score for row in sorted(rows)])
    assert min(scores[0]) > 0 and scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_rounds_and_replicas_scale_with_corpus_size():
    assert [
        LanguageModelConfig().schedule(2**power) for power in (0, 22, 30, 44)
    ] == [(3, 1), (4, 1), (8, 128), (15, 1_118_482)]


def test_sample_scores_beat_baseline_and_match_reference_counts(spark, small_dir):
    documents = read_sample_table(small_dir)
    rows = to_dicts(jobs.language_model_scores(spark, small_dir))
    doc_ids = documents["doc_id"].to_pylist()
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [
                zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids
            ],
        }
    )
    gains = [row["score"] - row["base_score"] for row in rows if row["held_out"]]
    assert sum(gains) > 0 and np.median(gains) > 0
    unigram_rows = [
        {name: value for name, value in row.items() if name != "score"} for row in rows
    ]
    assert_same_rows(
        unigram_rows, run_named_sql("unigram_scores", documents=documents, folds=folds)
    )


def test_untrained_model_matches_unigram_on_edge_cases_and_rare_words(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(random.Random(12), 100_000),
        "never seen",
        "ÄB äb",
    ]
    is_training = [n % 7 != 0 for n in range(len(texts))]
    config = LanguageModelConfig(max_symbols=20, n_rounds=1, learning_rate=0)
    scores_df = score_documents(
        create_documents_df(spark, texts),
        col("doc_id") % 7 != 0,
        config,
        shard_bytes=100_000,
    )
    rows = to_dicts(
        scores_df.withColumn("is_training", ~col("is_training")).withColumnRenamed(
            "is_training", "held_out"
        )
    )
    assert all(
        row.pop("score") == pytest.approx(row["base_score"], rel=1e-5) for row in rows
    )
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    folds = pa.table(
        {"doc_id": range(len(texts)), "held_out": np.logical_not(is_training)}
    )
    assert_same_rows(
        rows, run_named_sql("unigram_scores", documents=documents, folds=folds)
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs_df = table(spark, [(1, "a"), (1, "a"), (None, "A")]).selectExpr(
        "*", "0 AS address", "'x' AS score"
    )
    rows = score_documents(
        docs_df, lit(True), LanguageModelConfig(n_rounds=1)
    ).collect()
    assert [(row.train_tokens, row.base_score) for row in rows] == [
        (6, pytest.approx(2 * np.log10(4 / 9)))
    ] * 3


@pytest.mark.parametrize("texts", [[], ["held out"]])
def test_empty_training_set_yields_zero_scores(spark, texts):
    rows = score_documents(
        create_documents_df(spark, texts), lit(None).cast("boolean")
    ).collect()
    assert [(row.n_known, row.base_score, row.score) for row in rows] == [
        (0, 0, 0)
    ] * len(texts)
