"""Score documents with a word-level neural language model trained on the corpus itself.

Token counts are exact. The most frequent tokens form the vocabulary of a log-bilinear model (see ``log_bilinear``).
All others map to a single rare-token symbol, whose probability is split among them by their smoothed counts, so
probabilities sum to one over all known tokens plus the unknown token. Tokens are identified by 64-bit hashes.

Training runs for one epoch, split into rounds. Each round trains several model replicas on disjoint sets of documents
and averages their weights. The numbers of rounds and replicas depend only on the token count, so the trained model is
the same on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64

from ledgerwatch.llm.log_bilinear import LogBilinear
from ledgerwatch.llm.shards import (
    SHARD_BYTES,
    KeyOccurrences,
    ShardedCorpus,
    look_up_counts,
)
from ledgerwatch.llm.text import WordBatch, to_byte_buffer, hash_strings
from ledgerwatch.session import broadcast_model

_END_TOKEN_HASH = np.uint64(1)
_RARE_TOKEN_HASH = np.uint64(0)
_REPLICAS_PER_TASK = 16
_REPLICA_SCHEMA = "address long, n_tokens long, weights binary"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters. The model size bounds all data that is collected or broadcast.

    A corpus of up to ``copy_tokens`` tokens trains in ``n_rounds`` rounds; each 4x increase in size adds one round.
    """

    max_symbols: int = 16_384
    context: int = 2
    dimension: int = 16
    n_rounds: int = 3
    learning_rate: float = 0.1
    seed: int = 0
    copy_tokens: int = 2**20

    def schedule(self, n_tokens: int) -> tuple[int, int]:
        """Return the numbers of rounds and replicas per round, limiting each replica to about ``copy_tokens`` tokens."""
        n_chunks = max(n_tokens / self.copy_tokens, 1)
        n_rounds = self.n_rounds + ceil(log(n_chunks, 4))
        return n_rounds, ceil(n_chunks / n_rounds)


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Each text yields its lowercased words and an end token.

    ``keys`` holds the distinct hashes, ``codes`` each token's index into ``keys``, and ``lengths`` the tokens per text.
    """

    keys: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> _TokenBatch:
        words = WordBatch.of(texts, lower_case=True)
        codes = np.insert(words.codes, np.cumsum(words.counts()), len(words.spellings))
        return cls(
            np.append(hash_strings(words.spellings), _END_TOKEN_HASH),
            codes,
            words.counts() + 1,
        )


@dataclass(frozen=True)
class _LanguageModel:
    n_tokens: int
    n_distinct: int
    symbol_keys: np.ndarray
    network: LogBilinear

    def symbols(self, tokens: _TokenBatch) -> np.ndarray:
        vocab_index = pd.Index(self.symbol_keys)
        symbol_ids = vocab_index.get_indexer(tokens.keys).astype(np.int32)
        return np.where(
            symbol_ids < 0, vocab_index.get_loc(_RARE_TOKEN_HASH), symbol_ids
        )[tokens.codes]

    def score(self, shard: pa.Table, counts: pa.Table) -> pa.Table:
        tokens = _TokenBatch.of(shard["text"])
        token_counts = look_up_counts(counts, tokens.keys)[0][tokens.codes]
        symbols = self.symbols(tokens)
        log_probs = self.network.log_probabilities(
            self.network.contexts(symbols, tokens.lengths), symbols
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, np.cumsum(tokens.lengths) - tokens.lengths)

        log_count_sums = sum_per_text(np.log10(token_counts + 1))
        columns = {
            "n_tokens": tokens.lengths,
            "n_known": sum_per_text((token_counts > 0).astype(np.int64)),
            "train_tokens": np.full(len(shard), self.n_tokens),
            "base_score": log_count_sums
            - tokens.lengths * np.log10(self.n_tokens + self.n_distinct + 1),
            "score": log_count_sums
            + sum_per_text(log_probs - np.log(self.network.mass)[symbols]) / log(10),
        }
        return pa.table(
            {"doc_id": shard["doc_id"], "is_training": shard["is_training"], **columns}
        )


def _count_training_tokens(shard: pa.Table) -> KeyOccurrences:
    tokens = _TokenBatch.of(shard["text"])
    counts = np.bincount(
        tokens.codes,
        np.repeat(shard["is_training"].to_numpy(), tokens.lengths),
        len(tokens.keys),
    )
    return KeyOccurrences(tokens.keys, shard["address"][0].as_py(), counts)


def _init_model(counts: DataFrame, config: LanguageModelConfig) -> _LanguageModel:
    """Initialize the model to the smoothed unigram distribution, deduplicating tokens by their first shard."""
    vocabulary = counts.selectExpr(
        "address", "inline(arrays_zip(key, total, first))"
    ).where("first = address")
    n_tokens, n_distinct = vocabulary.selectExpr(
        "nvl(sum(total), 0)", "count(*)"
    ).first()
    frequent_tokens = vocabulary.where(
        col("total") >= max(2, n_tokens / (64 * config.max_symbols))
    )
    top_tokens = (
        frequent_tokens.orderBy(desc("total"), "key")
        .limit(config.max_symbols - 1)
        .toArrow()
    )
    mass = top_tokens["total"].to_numpy() + 1
    mass = np.append(mass, n_tokens + n_distinct + 1 - mass.sum())
    order = np.argsort(-mass, kind="stable")
    network = LogBilinear.unigram(
        mass[order], config.context, config.dimension, config.seed
    )
    return _LanguageModel(
        n_tokens,
        n_distinct,
        np.append(top_tokens["key"].to_numpy().view(np.uint64), _RARE_TOKEN_HASH)[
            order
        ],
        network,
    )


def _serialize_replica(table: pa.Table, n_tokens: int, weights: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "address": table["address"][:1],
            "n_tokens": [n_tokens],
            "weights": [weights.tobytes()],
        }
    )


def _average_replicas(copies: pa.Table) -> pa.Table:
    weights = (
        to_byte_buffer(copies["weights"])[0].view(np.float32).reshape(len(copies), -1)
    )
    token_counts = copies["n_tokens"]
    return _serialize_replica(
        copies,
        sum(token_counts.to_pylist()),
        np.average(weights, 0, token_counts.to_numpy()).astype(np.float32),
    )


def _train_round(
    model: _LanguageModel, shards: ShardedCorpus, learning_rate: float, seed: list[int]
) -> _LanguageModel:
    """Train one replica per shard, then tree-aggregate the replicas into an average weighted by token count."""
    model_broadcast = broadcast_model(shards.rows.sparkSession, model)

    def train_replica(shard: pa.Table) -> pa.Table:
        tokens = _TokenBatch.of(
            shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"]
        )
        network = model_broadcast.value.network
        symbols = model_broadcast.value.symbols(tokens)
        rng = np.random.default_rng([*seed, shard["address"][0].as_py()])
        contexts = network.contexts(symbols, tokens.lengths)
        return _serialize_replica(
            shard, len(symbols), network.trained(contexts, symbols, learning_rate, rng)
        )

    replicas = shards.apply(train_replica, _REPLICA_SCHEMA)
    n_replicas = shards.count
    while n_replicas > 1:
        grouped = replicas.withColumn(
            "address", expr(f"address DIV {_REPLICAS_PER_TASK}")
        ).groupBy("address")
        replicas = grouped.applyInArrow(_average_replicas, _REPLICA_SCHEMA)
        n_replicas = ceil(n_replicas / _REPLICAS_PER_TASK)
    averaged = replicas.collect()
    model_broadcast.destroy()
    flat_weights = (
        np.frombuffer(averaged[0].weights, np.float32)
        if averaged
        else model.network.weights.flat()
    )
    return replace(
        model,
        network=replace(
            model.network, weights=model.network.weights.shaped(flat_weights)
        ),
    )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Returns one row per input row with ``doc_id``, ``is_training``, ``n_tokens`` (lowercased words plus one end token),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed
    unigram model) and ``score`` (log10 probability under the trained model).

    A null text is treated as empty and has only the end token. If there are no training rows, both scores are 0.
    Duplicate rows are counted separately, and ``doc_id`` may be null. Other columns are ignored.
    """
    input_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        is_training.eqNullSafe(True).alias("is_training"),
    )
    shards = ShardedCorpus.of_size(input_df, shard_bytes)
    counts = shards.count_keys(_count_training_tokens, at_least=1)

    model = _init_model(counts, config)
    n_rounds, n_replicas = config.schedule(model.n_tokens)
    assigned_round = pmod(xxhash64(lit(config.seed), "lot"), n_rounds)
    for round_index in range(n_rounds):
        round_shards = ShardedCorpus.deal(
            shards.rows.where(col("is_training") & (assigned_round == round_index)),
            n_replicas,
        )
        model = _train_round(
            model,
            round_shards,
            config.learning_rate / (1 + round_index) ** 0.5,
            [config.seed, round_index],
        )

    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return shards.apply_with(
        counts,
        lambda shard, shard_counts: model_broadcast.value.score(shard, shard_counts),
        f"doc_id long, is_training boolean, {schema}",
    )
