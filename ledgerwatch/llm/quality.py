"""Score document quality with a k-nearest-neighbours (kNN) classifier in a latent semantic space.

Each text is a bag of two kinds of hashed terms: words and word shapes. A shape encodes a word's case, punctuation and
length, and whether it repeats earlier text. The latent space comes from a truncated SVD of the labelled examples'
term matrix. The examples are broadcast, and each document is compared against all of them.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ledgerwatch.functions.arrays import matrix_to_list_array, list_array_to_matrix
from ledgerwatch.llm.text import (
    WORD_PATTERN,
    WordBatch,
    to_byte_buffer,
    is_run_start,
    mix64,
    hash_strings,
    make_text_udf,
    rolling_hashes,
)
from ledgerwatch.session import broadcast_model
from ledgerwatch.sources.scratch import materialize, release

_WORD_HASH_BUCKETS = 768
_SHAPE_HASH_BUCKETS = 512
_BLOCK_ROWS = 256
_POWER_ITERATIONS = 12

# Classes for the first and last byte of a word, used in its shape. Unlisted bytes share one default class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()[]",
)
_LENGTH_BIN_EDGES = (2, 4, 7, 16)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _hash_word_shapes(words: WordBatch) -> np.ndarray:
    byte_to_class = np.zeros(256, np.int64)
    for class_id, members in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(members)] = class_id
    data, offsets = to_byte_buffer(words.spellings)
    shapes = (
        byte_to_class[data[offsets[:-1]]] * 8 + byte_to_class[data[offsets[1:] - 1]]
    )
    shapes = shapes * 8 + np.searchsorted(_LENGTH_BIN_EDGES, np.diff(offsets), "right")

    doc_word_hashes = mix64(
        ((words.rows.astype(np.int64) << 32) + words.codes).view(np.uint64)
    )
    is_repeated_trigram = np.zeros(len(doc_word_hashes), bool)
    is_repeated_trigram[2:] = (
        pd.Series(rolling_hashes(doc_word_hashes, 3)).duplicated().to_numpy()
    )
    repetition = np.where(is_run_start(doc_word_hashes), is_repeated_trigram, 2)
    return mix64((shapes[words.codes] * 4 + repetition).view(np.uint64))


def compute_term_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's relative term frequencies: hashed word terms, then hashed shape terms."""
    words = WordBatch.of(texts)
    word_terms = (
        hash_strings(pc.utf8_lower(words.spellings)) % _WORD_HASH_BUCKETS
    ).view(np.int64)[words.codes]
    shape_terms = (_hash_word_shapes(words) % _SHAPE_HASH_BUCKETS).view(
        np.int64
    ) + _WORD_HASH_BUCKETS
    n_features = _WORD_HASH_BUCKETS + _SHAPE_HASH_BUCKETS
    flat_indices = (
        np.stack([word_terms, shape_terms]) + words.rows.astype(np.int64) * n_features
    )
    counts = np.bincount(
        flat_indices.ravel(), minlength=len(texts) * n_features
    ).reshape(-1, n_features)
    return np.sqrt(
        counts.astype(np.float32)
        / np.maximum(words.counts(), 1).astype(np.float32)[:, None]
    )


def fit_latent_basis(features: np.ndarray, rank: int) -> np.ndarray:
    """Compute an orthonormal basis for the top ``rank`` right singular vectors using subspace iteration.

    The basis has fewer columns if ``features`` has lower rank.
    """
    gram = (features.T @ features).astype(np.float64)
    basis = np.random.default_rng(0).normal(size=(features.shape[1], rank))
    for _ in range(_POWER_ITERATIONS):
        basis = gram @ basis
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ basis)
        is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
        basis = basis @ (eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]))
    return basis


@dataclass(frozen=True)
class KnnQualityModel:
    """kNN classifier holding labelled unit vectors in a latent space and the projection of term features into it."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted fraction of positive labels among each text's nearest neighbours."""
        features = compute_term_features(texts)
        scores = features.any(axis=1).astype(np.float64)
        if len(self.labels):
            vectors = _l2_normalize(features @ self.projection)
            for start in range(0, len(texts), _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                scores[block] *= self._vote(vectors[block] @ self.examples.T)
        return scores

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        """Compute the weighted kNN vote, including ties with the k-th neighbour. Each weight is the squared odds of
        the cosine similarity, so a few close examples of a rare class outweigh distant ones of a common class.
        """
        kth = -min(self.n_neighbours, len(self.labels))
        rows, neighbours = np.nonzero(
            cosines >= np.partition(cosines, kth, axis=1)[:, [kth]]
        )
        similarity = np.clip(
            cosines[rows, neighbours].astype(np.float64), 1e-3, 1 - 1e-3
        )
        weights = (similarity / (1 - similarity)) ** 2
        return np.bincount(rows, weights * self.labels[neighbours]) / np.bincount(
            rows, weights
        )


def fit_knn_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    rank: int = 64,
    n_neighbours: int = 9,
) -> KnnQualityModel:
    """Fit a kNN model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_examples`` documents are sampled by a hash of ``doc_id``, which bounds the data that is collected
    and broadcast. Texts without words are excluded. If a document has several labels, the lowest is used.
    """
    non_empty_docs = docs.select("doc_id", "text").where(
        col("text").rlike(WORD_PATTERN)
    )
    sampled_labels = materialize(
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("float").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(compute_term_features(texts)), "array<float>"
    )
    features_df = non_empty_docs.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id", "label", features_udf("text").alias("terms")
    )
    sample = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    release(sampled_labels)
    if not len(sample):
        return KnnQualityModel(
            np.empty((0, 0)), np.empty((0, 0)), np.empty(0), n_neighbours
        )

    features = list_array_to_matrix(sample["terms"])
    projection = fit_latent_basis(features, rank)
    return KnnQualityModel(
        projection,
        _l2_normalize(features @ projection),
        sample["label"].to_numpy(),
        n_neighbours,
    )


def with_quality_score(
    docs: DataFrame, model: KnnQualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with a score from 0 to 1 for how likely the full ``text`` is to be high quality.

    A null or blank text scores 0. If the model has no examples, every other text scores 1.
    Rows are scored independently, so duplicate rows and nulls in other columns do not affect the result.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return docs.withColumn(
        output_col,
        make_text_udf(
            lambda texts: pa.array(model_broadcast.value.scores(texts)), "double"
        )("text"),
    )
