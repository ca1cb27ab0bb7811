"""Language identification with a byte-level bidirectional GRU.

Each text is split into fixed-size windows, which run through the network in batches. The network predicts language
probabilities for every byte, and a document's probabilities are the mean over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.llm.text import (
    to_byte_buffer,
    concat_ranges,
    runs,
    to_struct_array,
    make_text_udf,
)
from ledgerwatch.operators.joins import lookup
from ledgerwatch.session import broadcast_model
from ledgerwatch.sources.scratch import materialize, materialize_and_measure, release

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 64

# Approximate number of windows held in memory at once during training, regardless of text length.
WINDOWS_PER_LOAD = 2**18

_LETTER_PATTERN = r"\p{L}"
_CHUNK_BYTES = 64 * WINDOW_BYTES
_BATCH_WINDOWS = 128
_WINDOWS_PER_STEP = 1024
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class _ByteWindows(NamedTuple):
    """Texts split into rows of ``WINDOW_BYTES`` bytes. The last window of each text is padded with spaces."""

    content: np.ndarray
    is_text: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> _ByteWindows:
        content, offsets = to_byte_buffer(texts)
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        remaining_bytes = (
            np.repeat(np.diff(offsets), n_windows)
            - concat_ranges(n_windows) * WINDOW_BYTES
        )
        is_text = np.arange(WINDOW_BYTES) < remaining_bytes[:, None]
        padded = np.full(is_text.shape, ord(" "), np.uint8)
        padded[is_text] = content
        return cls(padded, is_text, np.repeat(np.arange(len(texts)), n_windows))


class _TimeStep(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


class BidirectionalRNN(NamedTuple):
    """GRU weights, one set per direction except for the shared byte embedding. Activations have shape (unit, window)."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_language: np.ndarray

    @classmethod
    def random(
        cls,
        n_languages: int,
        n_units: int,
        draw: np.random.Generator,
        n_inputs: int = 12,
    ) -> BidirectionalRNN:
        """Return a randomly initialized network."""
        shapes = (
            (256, n_inputs),
            (2, 3 * n_units, n_inputs),
            (2, 3 * n_units, n_units),
            (2, n_languages, n_units),
        )
        return cls(
            *(
                draw.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )

    def _steps(self, inputs: np.ndarray, direction: int) -> Iterator[_TimeStep]:
        n = self.from_state.shape[2]
        state = np.zeros((n, inputs.shape[1]), inputs.dtype)
        for step_input in inputs[_DIRECTION_SLICES[direction]]:
            input_proj = self.from_input[direction] @ step_input.T
            state_proj = self.from_state[direction] @ state
            gates = input_proj[: 2 * n]
            candidate = input_proj[2 * n :]
            gates += state_proj[: 2 * n]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[:n] * state_proj[2 * n :]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[n:]
            state += candidate
            yield _TimeStep(gates, state_proj[2 * n :], candidate, state)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte language probabilities with shape (position, language, window)."""
        inputs = self.embedding.take(windows.T, axis=0)
        logits = np.zeros(
            (len(inputs), self.to_language.shape[1], len(windows)), inputs.dtype
        )
        for direction, time_order in enumerate(_DIRECTION_SLICES):
            for step_logits, step in zip(
                logits[time_order], self._steps(inputs, direction), strict=True
            ):
                step_logits += self.to_language[direction] @ step.state
        return _softmax(logits)

    def gradient(
        self, windows: np.ndarray, is_text: np.ndarray, labels: np.ndarray
    ) -> BidirectionalRNN:
        """Compute the gradient of the mean cross-entropy over non-padding positions by backpropagation through time."""
        inputs = self.embedding.take(windows.T, axis=0)
        activations = [
            _TimeStep(*map(np.stack, zip(*self._steps(inputs, d), strict=True)))
            for d in range(2)
        ]
        grad_logits = _softmax(
            sum(
                self.to_language[d] @ activations[d].state[_DIRECTION_SLICES[d]]
                for d in range(2)
            )
        )
        grad_logits[:, labels, np.arange(len(windows))] -= 1
        grad_logits *= is_text.T[:, None] / is_text.sum()

        def sum_outer_products(
            grad_outputs: np.ndarray, layer_inputs: np.ndarray
        ) -> np.ndarray:
            return (grad_outputs @ layer_inputs.transpose(0, 2, 1)).sum(axis=0)

        grads, grad_inputs = BidirectionalRNN(*map(np.zeros_like, self)), 0
        for d, time_order in enumerate(_DIRECTION_SLICES):
            prev_states = np.concatenate(
                [np.zeros_like(activations[d].state[:1]), activations[d].state[:-1]]
            )
            grad_input_proj, grad_state_proj = self._unroll(
                activations[d],
                prev_states,
                self.to_language[d].T @ grad_logits[time_order],
                d,
            )
            grads.to_language[d] = sum_outer_products(
                grad_logits[time_order], activations[d].state
            )
            grads.from_state[d] = sum_outer_products(grad_state_proj, prev_states)
            grads.from_input[d] = sum_outer_products(
                grad_input_proj, inputs[time_order].transpose(0, 2, 1)
            )
            grad_inputs += (self.from_input[d].T @ grad_input_proj)[time_order]
        byte_ids = windows.T.astype(np.intp).ravel()
        grads.embedding.T[:] = [
            np.bincount(byte_ids, grad_dim.ravel(), 256)
            for grad_dim in grad_inputs.transpose(1, 0, 2)
        ]
        return grads

    def _unroll(
        self,
        steps: _TimeStep,
        before: np.ndarray,
        grad_state: np.ndarray,
        direction: int,
    ):
        """Backpropagate ``grad_state`` through time and return the gradients of the input and state projections.

        ``before`` holds the previous hidden state for each time step.
        """
        reset, update = np.split(steps.gates, 2, axis=1)
        candidate_deriv = (1 - update) * (1 - steps.proposal**2)
        reset_deriv = candidate_deriv * steps.recalled * 2 * reset * (1 - reset)
        update_deriv = (before - steps.proposal) * 2 * update * (1 - update)
        grad_state_proj = np.stack(
            [reset_deriv, update_deriv, candidate_deriv * reset], axis=1
        )
        grad_next = 0
        shape = (len(grad_state), -1, grad_state.shape[2])
        for t in reversed(range(len(grad_state))):
            grad_state[t] += grad_next
            grad_state_proj[t] *= grad_state[t]
            grad_recurrent = self.from_state[direction].T @ grad_state_proj[t].reshape(
                shape[1:]
            )
            grad_next = grad_state[t] * update[t] + grad_recurrent
        grad_input_proj = (
            np.stack([reset_deriv, update_deriv, candidate_deriv], axis=1)
            * grad_state[:, None]
        )
        return grad_input_proj.reshape(shape), grad_state_proj.reshape(shape)


def _stratified_sample(
    labelled: DataFrame, max_documents: int, seed: int
) -> tuple[DataFrame, float]:
    """Sample distinct documents evenly across languages. Also return the ``rank`` cutoff for ``max_documents``."""
    lang_counts, metrics = materialize_and_measure(
        labelled.groupBy("lang").count(), n_languages=count("*")
    )
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text", "lang"), 11) / 2.0**53
    )
    ranked = lookup(labelled, lang_counts, "lang", "inner").select(
        "lang", "text", (uniform_hash * col("count")).alias("rank")
    )
    in_quota = ranked.filter(
        col("rank") * metrics["n_languages"] <= max_documents
    ).filter(col("text").rlike(_LETTER_PATTERN))
    sampled = materialize(in_quota.distinct())
    release(lang_counts)
    return (
        sampled,
        sampled.select("rank")
        .orderBy("rank")
        .limit(max_documents)
        .agg(F.max("rank"))
        .first()[0],
    )


@dataclass(frozen=True)
class TrainingSample:
    """The full texts of sampled labelled documents, as chunks (``pieces``) hashed into ``n_loads`` partitions."""

    pieces: DataFrame
    n_loads: int
    n_windows: dict[str, int]

    @classmethod
    def draw(cls, docs: DataFrame, max_documents: int, seed: int) -> TrainingSample:
        """Sample up to ``max_documents`` rows that have a ``lang`` and contain a letter. Duplicate rows count once."""
        labelled = docs.select("doc_id", "text", col("lang").cast("string")).filter(
            "lang IS NOT NULL"
        )
        sampled, max_rank = _stratified_sample(labelled, max_documents, seed)
        chunk_sql = f"sequence(1, length(bytes), {_CHUNK_BYTES}), start -> substring(bytes, start, {_CHUNK_BYTES})"
        # Explode a single-element array so that the bytes are copied once per document rather than once per chunk.
        chunks = materialize(
            sampled.filter(col("rank") <= max_rank)
            .withColumn("bytes", explode(array(col("text").cast("binary"))))
            .selectExpr(
                "lang", "rank", f"posexplode(transform({chunk_sql})) AS (place, piece)"
            )
            .selectExpr("lang", "piece", "xxhash64(rank, place) AS lot")
        )
        release(sampled)
        n_windows = dict(
            sorted(
                chunks.groupBy("lang")
                .agg(F.sum(F.ceil(length("piece") / WINDOW_BYTES)))
                .collect()
            )
        )
        return cls(chunks, ceil(sum(n_windows.values()) / WINDOWS_PER_LOAD), n_windows)

    def batches(
        self, n_epochs: int, draw: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield shuffled mini-batches of (bytes, non-padding mask, language index), covering each window once per epoch."""

        @lru_cache(maxsize=1)
        def load_partition(partition_id: int) -> tuple[_ByteWindows, np.ndarray]:
            rows = (
                self.pieces.filter(pmod("lot", self.n_loads) == partition_id)
                .toArrow()
                .sort_by("lot")
            )
            return (
                _ByteWindows.of(rows["piece"]),
                pc.index_in(rows["lang"], pa.array(list(self.n_windows))).to_numpy(),
            )

        for _, partition_id in product(range(n_epochs), range(self.n_loads)):
            windows, labels = load_partition(partition_id)
            shuffled = draw.permutation(len(windows.row))
            for start in range(0, len(shuffled), _BATCH_WINDOWS):
                rows = shuffled[start : start + _BATCH_WINDOWS]
                yield windows.content[rows], windows.is_text[rows], labels[
                    windows.row[rows]
                ]


def _train_network(
    sample: TrainingSample, n_units: int, n_steps: int, seed: int
) -> BidirectionalRNN:
    """Train for whole epochs using Adam with learning rate decay, weighting all languages equally."""
    rng = np.random.default_rng(seed)
    class_counts = np.array(list(sample.n_windows.values()))
    network = BidirectionalRNN.random(len(class_counts), n_units, rng)
    n_epochs = ceil(n_steps / ceil(class_counts.sum() / _BATCH_WINDOWS))
    n_seen = 0
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in network]
    for step, (windows, is_text, labels) in enumerate(
        sample.batches(n_epochs, rng), start=1
    ):
        grads = network.gradient(
            windows, (is_text / class_counts[labels, None]).astype(np.float32), labels
        )
        remaining_fraction = 1 - n_seen / (n_epochs * int(class_counts.sum()))
        n_seen = n_seen + len(windows)
        learning_rate = (
            0.02
            * min(1, 2 * remaining_fraction)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


@dataclass(frozen=True)
class LanguageTagger:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: BidirectionalRNN

    def _by_step(self, texts: pa.Array) -> Iterator[tuple[_ByteWindows, np.ndarray]]:
        windows = _ByteWindows.of(texts)
        for start in range(0, len(windows.row), _WINDOWS_PER_STEP):
            batch = _ByteWindows(
                *(field[start : start + _WINDOWS_PER_STEP] for field in windows)
            )
            yield batch, self.network.probabilities(batch.content)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and that language's mean per-byte probability."""
        sums = np.zeros((len(texts), len(self.languages)))
        for windows, probabilities in self._by_step(texts):
            probabilities *= np.ascontiguousarray(windows.is_text.T, np.float32)[
                :, None
            ]
            np.add.at(sums, windows.row, probabilities.sum(axis=0).T.astype(np.float64))
        score = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9)
        return to_struct_array(
            lang_pred=pa.array(self.languages).take(sums.argmax(axis=1)), score=score
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Segment each text into maximal byte ranges with the same predicted language."""
        batch_labels = [
            probabilities.argmax(axis=1).T[windows.is_text]
            for windows, probabilities in self._by_step(texts)
        ]
        labels = np.concatenate([np.empty(0, np.intp), *batch_labels])
        offsets = to_byte_buffer(texts)[1]
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        starts, sizes = runs(rows, labels)
        span_starts = starts - offsets[rows[starts]]
        spans = to_struct_array(
            start=span_starts,
            end=span_starts + sizes,
            lang=pa.array(self.languages).take(labels[starts]),
        )
        return values_to_list_array(
            spans, np.bincount(rows[starts], minlength=len(texts))
        )


def fit_tagger(
    docs: DataFrame,
    max_documents: int = 8192,
    n_units: int = 12,
    n_steps: int = 400,
    seed: int = 0,
) -> LanguageTagger:
    """Train a tagger on ``text`` and ``lang``. Rows with a null ``lang`` or no letters are ignored.

    Only the number of documents is capped; sampled texts are never truncated. Training runs enough whole epochs to
    reach ``n_steps`` steps. The defaults suit a handful of languages; increase ``n_units`` and ``n_steps`` for more.
    """
    sample = TrainingSample.draw(docs, max_documents, seed)
    if sample.n_windows:
        tagger = LanguageTagger(
            tuple(sample.n_windows), _train_network(sample, n_units, n_steps, seed)
        )
    else:
        tagger = LanguageTagger(
            (UNDETERMINED_LANGUAGE,),
            BidirectionalRNN.random(1, 1, np.random.default_rng(seed)),
        )
    release(sample.pieces)
    return tagger


def with_language(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text`` alone.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the tagger had no training
    data. Ties are broken by language name. Duplicate rows and nulls in other columns do not affect the result.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)
    predict_udf = make_text_udf(
        lambda texts: broadcast_tagger.value.predict(texts),
        "lang_pred string, score double",
    )
    is_known = col("text").rlike(_LETTER_PATTERN) & (
        col("lang_pred.lang_pred") != UNDETERMINED_LANGUAGE
    )
    return docs.withColumn("lang_pred", predict_udf("text")).withColumns(
        {
            "lang_pred": when(is_known, col("lang_pred.lang_pred")).otherwise(
                UNDETERMINED_LANGUAGE
            ),
            "score": when(is_known, col("lang_pred.score")).otherwise(0.0),
        }
    )


def with_language_spans(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add or replace ``lang_spans``: byte ranges ``[start, end)`` with their ``lang``. A null text has no spans."""
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)
    spans_udf = make_text_udf(
        lambda texts: broadcast_tagger.value.spans(texts),
        "array<struct<start:long, end:long, lang:string>>",
    )
    return docs.withColumn("lang_spans", spans_udf("text"))
