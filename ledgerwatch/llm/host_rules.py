"""Document quality rules, and host-level filtering based on how often a host's documents fail them.

Raw failure rates are unreliable for small hosts: three failures out of three may be chance, unlike three thousand out
of three thousand. Each host's rate is therefore shrunk towards a beta prior fitted to all hosts by the method of
moments.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when

from ledgerwatch.llm.text import (
    WordBatch,
    mix64,
    to_struct_array,
    make_text_udf,
    rolling_hashes,
)
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

# Bounds on the prior strength, in pseudo-documents. The lower bound is also the fallback when there are too few hosts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word count, repeated words, symbols per word, duplicate lines and host failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the text metric columns."""
        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
            "symbols": 100 * col("n_symbols")
            > self.max_symbol_percent * col("n_words"),
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
        }


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    doc_word_hashes = mix64(
        ((words.rows.astype(np.int64) << 32) + words.codes).view(np.uint64)
    )
    is_repeated = (
        pd.Series(rolling_hashes(doc_word_hashes, REPEAT_WINDOW))
        .duplicated(keep=False)
        .to_numpy()
    )
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[offset : offset + len(is_repeated)] |= is_repeated
    return is_covered


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = WordBatch.of(texts)

    def sum_per_doc(vocab_values: pa.Array) -> np.ndarray:
        return np.bincount(
            words.rows, vocab_values.to_numpy()[words.codes], len(texts)
        ).astype(np.int64)

    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return to_struct_array(
        n_words=words.counts(),
        word_chars=sum_per_doc(pc.utf8_length(words.spellings)),
        n_symbols=sum_per_doc(
            pc.count_substring_regex(words.spellings, SYMBOL_PATTERN)
        ),
        n_dup_lines=np.array([len(lines) - len(set(lines)) for lines in lines_per_doc]),
        n_repeat_words=words.counts(_in_repeated_window(words)),
        n_lines=np.array([len(lines) for lines in lines_per_doc]),
    )


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the beta distribution of true host failure rates.

    ``host_stats`` has ``host_docs`` and ``host_failures``. The intra-host correlation is derived from the
    overdispersion of the observed rates, using Kleinman's moment estimator with hosts weighted by size.
    """
    n_hosts, n_docs, n_failures, sum_sq_docs, weighted_sq_rates = host_stats.selectExpr(
        "count(*)",
        "sum(host_docs)",
        "sum(host_failures)",
        "sum(pow(host_docs, 2))",
        "sum(pow(host_failures, 2) / host_docs)",
    ).first()
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or not 0 < mean < 1:
        return mean, _WEAKEST_PRIOR
    correlation = (
        (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean)) - (n_hosts - 1)
    ) / (n_docs - sum_sq_docs / n_docs - (n_hosts - 1))
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def evaluate_host_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text metrics, ``failed_rules``, host statistics and ``kept`` for each row of ``docs``.

    A host is rejected if its smoothed failure rate exceeds ``rules.max_host_failure_rate``. A document is kept if it
    fails no rule and its host is not rejected. ``n_repeat_words`` counts words in 8-grams that occur more than once in
    the text, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.

    A null text has no words and therefore fails. A document without a host is checked against the document-level rules
    only. Duplicate rows are counted separately, and ``doc_id`` may be null. Other columns are ignored.
    """
    host = col(host) if isinstance(host, str) else host
    failed_rules = array_compact(
        array(*[when(condition, name) for name, condition in rules.failures().items()])
    )
    doc_metrics = materialize(
        docs.select(
            "doc_id",
            host.alias("host"),
            make_text_udf(_compute_text_metrics, _METRICS_SCHEMA)("text").alias(
                "measures"
            ),
        )
        .select("doc_id", "host", "measures.*")
        .withColumn("failed_rules", failed_rules)
    )
    host_stats = materialize(
        doc_metrics.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            expr("count(*) AS host_docs"),
            expr("count_if(size(failed_rules) > 0) AS host_failures"),
        )
    )
    prior_mean, prior_strength = estimate_beta_prior(host_stats)
    smoothed_rate = (col("host_failures") + prior_mean * prior_strength) / (
        col("host_docs") + prior_strength
    )
    return (
        lookup(
            doc_metrics,
            host_stats.withColumn("host_failure_rate", smoothed_rate),
            "host",
        )
        .withColumn(
            "host_rejected",
            (col("host_failure_rate") > rules.max_host_failure_rate).eqNullSafe(True),
        )
        .withColumn("kept", expr("size(failed_rules) = 0 AND NOT host_rejected"))
    )
