"""Log-bilinear language model trained with noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The context embeddings are projected linearly to a predicted vector. A symbol's score is its log unigram probability
plus the dot product of that vector with the symbol's output embedding. The softmax is class-factored: symbols are
binned into classes by frequency, and P(symbol) = P(class) * P(symbol | class). Both factors are normalized exactly, at
a per-token cost of roughly the square root of the vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt, log
from typing import NamedTuple

import numpy as np

from ledgerwatch.llm.text import sizes_to_offsets, concat_ranges, is_run_start, runs

# Tokens of the same class are grouped and share noise samples, so all scores are computed with small matmuls.
_GROUP_SIZE = 16
_NOISE_SAMPLES = 8
_GROUPS_PER_STEP = 512
_TOKENS_PER_MATMUL = 2048


class Weights(NamedTuple):
    """Model parameters. ``outputs`` has one row per symbol followed by one per class; its last column is the bias."""

    inputs: np.ndarray
    mixing: np.ndarray
    outputs: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([param.ravel() for param in self])

    def shaped(self, vector: np.ndarray) -> Weights:
        """Return views into a flat vector, reshaped to match these weights."""
        chunks = np.split(vector, np.cumsum([param.size for param in self])[:-1])
        return Weights(
            *(
                chunk.reshape(param.shape)
                for chunk, param in zip(chunks, self, strict=True)
            )
        )

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's concatenated embeddings and its predicted vector, which ends in 1 for the bias."""
        context_embeddings = self.inputs.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predicted = context_embeddings @ self.mixing
        predicted[:, -1] = 1
        return context_embeddings, predicted


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating duplicate indices.

    Column pairs are viewed as complex numbers, which halves the work.
    """
    n_pairs = table.shape[1] // 2
    flat_indices = rows.reshape(-1, 1).astype(np.intp) * n_pairs + np.arange(n_pairs)
    np.add.at(
        table.view(np.complex64).ravel(),
        flat_indices.ravel(),
        values.view(np.complex64).ravel(),
    )


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a symbol is data rather than noise. The model and noise unigram terms cancel."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - log(_NOISE_SAMPLES)))


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model with symbol ids in descending order of ``mass``, their smoothed count.

    One extra id is reserved for the start-of-text symbol.
    """

    mass: np.ndarray
    class_of: np.ndarray
    weights: Weights

    @classmethod
    def unigram(
        cls, mass: np.ndarray, context: int, dimension: int, seed: int
    ) -> LogBilinear:
        """Create an untrained model with probabilities proportional to ``mass``. ``dimension`` must be even."""
        sqrt_mass = np.sqrt(mass)
        rng = np.random.default_rng(seed)
        bins = (
            (np.cumsum(sqrt_mass) - sqrt_mass)
            / sqrt_mass.sum()
            * (isqrt(len(mass)) // 2 + 1)
        ).astype(np.int64)
        class_of = (np.cumsum(is_run_start(bins)) - 1).astype(np.int16)
        inputs = rng.normal(0, 0.1, (len(mass) + 1, dimension))
        mixing = rng.normal(0, dimension**-0.5, (context * dimension, dimension))
        outputs = np.zeros((len(mass) + int(class_of[-1]) + 1, dimension))
        return cls(
            mass,
            class_of,
            Weights(*(param.astype(np.float32) for param in (inputs, mixing, outputs))),
        )

    def contexts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each symbol's context window, nearest symbol first, for concatenated texts of the given lengths."""
        positions = concat_ranges(lengths)
        lags = range(1, len(self.weights.mixing) // self.weights.inputs.shape[1] + 1)
        return np.stack(
            [
                np.where(positions >= lag, np.roll(symbols, lag), len(self.mass))
                for lag in lags
            ],
            axis=1,
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its context."""
        classes, (class_starts, class_sizes) = self.class_of[symbols], runs(
            self.class_of
        )
        outputs = self.weights.outputs.copy()
        outputs[:, -1] += np.log(
            np.concatenate([self.mass, np.add.reduceat(self.mass, class_starts)])
        )

        def target_log_softmax(
            candidates: np.ndarray, predicted: np.ndarray, targets: np.ndarray
        ) -> np.ndarray:
            logits = candidates @ predicted.T
            logits -= logits.max(axis=0)
            target_logits = logits[targets, np.arange(len(predicted))]
            return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

        log_probs = np.empty(len(symbols))
        order = np.argsort(classes, kind="stable")
        for start, count in zip(*runs(classes[order]), strict=True):
            class_id = classes[order[start]]
            offset = class_starts[class_id]
            for batch_start in range(start, start + count, _TOKENS_PER_MATMUL):
                rows = order[
                    batch_start : min(batch_start + _TOKENS_PER_MATMUL, start + count)
                ]
                _, predicted = self.weights.predict(contexts.take(rows, axis=0))
                within_class = target_log_softmax(
                    outputs[offset : offset + class_sizes[class_id]],
                    predicted,
                    symbols[rows] - offset,
                )
                log_probs[rows] = within_class + target_log_softmax(
                    outputs[len(self.mass) :], predicted, class_id
                )
        return log_probs

    def trained(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Run one epoch of Adagrad over the shuffled tokens and return the updated weights as a flat vector."""
        flat_weights = self.weights.flat()
        flat_grad = np.empty_like(flat_weights)
        grad_sq_sum = np.ones_like(flat_weights)
        weights = self.weights.shaped(flat_weights)
        gradient = self.weights.shaped(flat_grad)
        groups = self._groups(symbols, rng)
        noise = self._noise(self.class_of[symbols[groups[:, 0]]], rng)
        for start in range(0, len(groups), _GROUPS_PER_STEP):
            batch = slice(start, start + _GROUPS_PER_STEP)
            token_indices = groups[batch]
            flat_grad[:] = 0
            batch_contexts = contexts.take(token_indices.ravel(), axis=0)
            self.add_gradient(
                gradient,
                weights,
                batch_contexts,
                symbols[token_indices],
                token_indices >= 0,
                noise[batch],
            )
            grad_sq_sum += flat_grad * flat_grad
            flat_grad *= learning_rate
            flat_grad /= np.sqrt(grad_sq_sum)
            flat_weights -= flat_grad
        return flat_weights

    def _groups(self, symbols: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Shuffle the token indices into fixed-size, single-class groups, one per row, padded with -1."""
        shuffled = rng.permutation(len(symbols))
        classes = self.class_of[symbols[shuffled]]
        class_counts = np.bincount(classes)
        offsets = sizes_to_offsets(-(-class_counts // _GROUP_SIZE) * _GROUP_SIZE)
        groups = np.full(offsets[-1], -1)
        groups[np.repeat(offsets[:-1], class_counts) + concat_ranges(class_counts)] = (
            shuffled[np.argsort(classes, kind="stable")]
        )
        return groups.reshape(-1, _GROUP_SIZE)[
            rng.permutation(len(groups) // _GROUP_SIZE)
        ]

    def _noise(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return each group's row indices into ``outputs``: true class, noise classes, then in-class noise symbols."""
        cum_mass, (class_starts, class_sizes) = sizes_to_offsets(self.mass), runs(
            self.class_of
        )
        low = cum_mass[class_starts][classes, None]
        high = cum_mass[class_starts + class_sizes][classes, None]
        shape = (len(classes), _NOISE_SAMPLES)
        noise_symbols = (
            np.searchsorted(cum_mass, rng.integers(low, high, shape), "right") - 1
        )
        noise_classes = (
            np.searchsorted(
                cum_mass[class_starts], rng.integers(cum_mass[-1], size=shape), "right"
            )
            - 1
        )
        return np.hstack(
            [
                np.hstack([classes[:, None], noise_classes]) + len(self.mass),
                noise_symbols,
            ]
        )

    @staticmethod
    def add_gradient(
        gradient: Weights,
        weights: Weights,
        contexts: np.ndarray,
        symbols: np.ndarray,
        token_mask: np.ndarray,
        noise,
    ) -> None:
        """Accumulate the gradient of the NCE loss, which contrasts each group's true class and symbols with noise."""
        context_embeddings, predicted = weights.predict(contexts)
        predicted = predicted.reshape(*symbols.shape, -1)
        target_vectors = weights.outputs.take(symbols, axis=0)
        shared_vectors = weights.outputs.take(noise, axis=0)
        target_error = (
            (
                _nce_data_probability(
                    np.einsum("gtd,gtd->gt", predicted, target_vectors)
                )
                - 1
            )
            * token_mask
        )[..., None]
        shared_error = _nce_data_probability(
            predicted @ shared_vectors.transpose(0, 2, 1)
        )
        shared_error[..., 0] -= 1
        shared_error[~token_mask] = 0
        _scatter_add(gradient.outputs, symbols, target_error * predicted)
        _scatter_add(
            gradient.outputs, noise, shared_error.transpose(0, 2, 1) @ predicted
        )

        grad_predicted = (
            target_error * target_vectors + shared_error @ shared_vectors
        ).reshape(len(contexts), -1)
        grad_predicted[:, -1] = 0
        gradient.mixing[:] += context_embeddings.T @ grad_predicted
        _scatter_add(gradient.inputs, contexts, grad_predicted @ weights.mixing.T)
