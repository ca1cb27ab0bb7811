"""Tests for quality rules: document metrics (checked by hand and against SQL) and host-level rejection."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import jobs
from ledgerwatch.llm.host_rules import estimate_beta_prior, evaluate_host_quality
from tests.compare import assert_same_rows, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    run_named_sql,
    read_sample_table,
    table,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_hand_computed_values(spark):
    expected = {
        "é<b> 😀|": (2, 6, 3, 0, 0),
        "x\n \nx\n \nx\r\nX": (4, 4, 0, 1, 0),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 9: (9, 9, 0, 0, 9),
        "1 2 3 4 5 6 7 8 x 1 2 3 4\n5 6 7 8 y": (18, 18, 0, 0, 16),
        "1 2 3 4 5 6 7 x 1 2 3 4 5 6 7": (15, 15, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    result_df = evaluate_host_quality(
        create_documents_df(spark, list(expected)), host="text"
    )
    assert {
        row[0]: tuple(row[1:])
        for row in result_df.select("host", *METRIC_COLUMNS).collect()
    } == expected


def test_edge_case_and_long_texts_match_sql(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        (prose(random.Random(13), 30_000) + "\n") * 2 + "end",
    ]
    expected = run_named_sql(
        "rule_measures",
        documents=pa.table({"doc_id": range(len(texts)), "text": texts}),
    )
    result_df = evaluate_host_quality(
        create_documents_df(spark, texts), host="doc_id"
    ).select("doc_id", *METRIC_COLUMNS)
    assert_same_rows(
        to_dicts(result_df),
        [{name: row[name] for name in result_df.columns} for row in expected],
    )


def test_sample_documents_match_sql_and_quality_labels(spark, small_dir):
    result_df = jobs.rule_verdicts(spark, small_dir)
    expected = run_named_sql("rule_measures", documents=read_sample_table(small_dir))
    assert_same_rows(to_dicts(result_df.select(*expected[0])), expected)
    quality = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(small_dir, "labels").to_pylist()
    }
    rows = result_df.collect()
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        np.mean(
            [
                r.kept == quality[r.doc_id]
                for r in rows
                if r.doc_id in quality and not r.base_failed
            ]
        )
        > 0.98
    )


def test_prior_is_recovered_from_beta_binomial_counts(spark):
    rng = np.random.default_rng(14)
    sizes = rng.integers(1, 200, 5000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, 5000)).tolist(), strict=True
    )
    hosts_df = table(spark, list(counts), "host_docs long, host_failures long")
    assert estimate_beta_prior(hosts_df) == pytest.approx((0.2, 15), rel=0.08)


def test_high_failure_hosts_are_rejected_only_with_enough_documents(spark):
    valid_text = prose(random.Random(15), 40)
    hosts = {f"fine{i}": (50, i % 10) for i in range(60)} | {
        "spam": (100, 70),
        "unlucky": (3, 2),
        None: (10, 9),
    }
    rows = [
        (None, "bad" if i < n_failed else valid_text, host)
        for host, (size, n_failed) in hosts.items()
        for i in range(size)
    ]
    actual = evaluate_host_quality(
        table(spark, rows, DOCS_SCHEMA).selectExpr("*", "1 AS host", "2 AS n_words")
    ).collect()
    assert len(actual) == len(rows) and {
        row.host for row in actual if row.host_rejected
    } == {"spam"}
    retained_counts = Counter(row.host for row in actual if row.kept)
    assert retained_counts == {
        host: size - n_failed
        for host, (size, n_failed) in hosts.items()
        if host != "spam"
    }


def test_smoothed_failure_rates_match_reference_calculation(spark):
    valid_text = prose(random.Random(15), 40)
    sizes = np.array([40, 10, 30, 2])
    failures = np.array([4, 6, 6, 1])
    rows = [
        (None, valid_text * int(i >= failures[host]), str(host))
        for host, size in enumerate(sizes)
        for i in range(size)
    ]
    mean = failures.sum() / sizes.sum()
    dof = len(sizes) - 1
    chi_squared = (sizes * (failures / sizes - mean) ** 2).sum() / (mean * (1 - mean))
    prior_strength = ((sizes * (1 - sizes / sizes.sum())).sum() - dof) / (
        chi_squared - dof
    ) - 1
    rates = dict(
        evaluate_host_quality(table(spark, rows, DOCS_SCHEMA))
        .select("host", "host_failure_rate")
        .collect()
    )
    assert [rates[host] for host in "0123"] == pytest.approx(
        (failures + prior_strength * mean) / (sizes + prior_strength)
    )


def test_handles_empty_input(spark):
    assert evaluate_host_quality(table(spark, [], DOCS_SCHEMA)).collect() == []
