"""Tests for the filter audit, checked against sequentially applied filters. All documents built here are synthetic."""

import random
from itertools import pairwise, permutations
from math import factorial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from ledgerwatch.llm import jobs
from ledgerwatch.llm.decision_diagram import DecisionDiagram, adjacent_swap_permutations
from ledgerwatch.llm.filter_audit import CorpusFilter, audit_filters
from tests.compare import assert_same_rows, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    create_documents_df,
    prose,
    run_named_sql,
    read_sample_table,
)


@pytest.mark.parametrize("n", range(1, 7))
def test_adjacent_swaps_generate_all_permutations(n):
    orders = list(adjacent_swap_permutations(n))
    assert len(orders) == len(set(map(tuple, orders))) == factorial(n)
    for before, after in pairwise(orders):
        first, second = (pos for pos in range(n) if before[pos] != after[pos])
        assert second == first + 1


@pytest.mark.parametrize("n_masks", [1, 7, 32])
def test_reordered_diagram_matches_rebuilt_diagram(n_masks):
    rng = random.Random(n_masks)
    counts = {
        mask: (rng.randrange(1, 3), rng.randrange(2))
        for mask in rng.sample(range(32), n_masks)
    }
    diagram = DecisionDiagram(counts, 5)
    for order in rng.sample(list(permutations(range(5))), 120):
        diagram.reorder(order)
        remaining, expected = list(counts), []
        for bit in order:
            remaining, removed = (
                [mask for mask in remaining if mask >> bit & 1 == failed]
                for failed in (0, 1)
            )
            expected.append(
                tuple(
                    tuple(sum(counts[m][i] for m in masks) for i in (0, 1))
                    for masks in (remaining, removed)
                )
            )
        permuted_counts = {
            sum((m >> bit & 1) << pos for pos, bit in enumerate(order)): n
            for m, n in counts.items()
        }
        assert diagram.all_pass_path() == expected
        assert diagram.n_nodes == DecisionDiagram(permuted_counts, 5).n_nodes


def test_identical_branches_are_deduplicated():
    assert DecisionDiagram(dict.fromkeys(range(1024), (3,)), 10).n_nodes == 10


def assert_matches_sql(spark, data_dir):
    expected = run_named_sql(
        "filter_steps",
        documents=read_sample_table(data_dir),
        labels=read_sample_table(data_dir, "labels"),
    )
    assert_same_rows(to_dicts(jobs.filter_interactions(spark, data_dir)), expected)
    return expected


def test_sample_documents_match_sql(spark, small_dir):
    assert len(assert_matches_sql(spark, small_dir)) % 600 == 0


def test_boundary_values_nulls_duplicates_and_long_text_match_sql(spark, tmp_path):
    boundary_texts = [" ".join(VOCABULARY[:n]) for n in (49, 50)] + [
        "A" + "😀" * n for n in (18, 19)
    ]
    boundary_texts += [
        " ".join(VOCABULARY[:n] + VOCABULARY[:1] * (100 - n)) for n in (64, 65)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *"#$%&*|<",
        prose(random.Random(1), 200_000),
    ] * 2
    rows = [
        {"doc_id": i, "text": text, "source": ["a", None, ""][i % 3], "mask": 7}
        for i, text in enumerate(texts)
    ]
    rows += [*rows[:12], {**rows[11], "doc_id": None}]
    labels = [
        {"doc_id": i // 2 or None, "quality": [1, 0, None][i % 3], "toxic": i % 5}
        for i in range(70)
    ]
    for name, records in (("documents", rows), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")
    assert len(assert_matches_sql(spark, str(tmp_path))) == 2 * 600


def test_explicit_filter_orders_match_hand_computed_values(spark):
    docs_df = create_documents_df(spark, ["a", "a", "long", "long", "new"]).selectExpr(
        "*", "1 AS part", "2 AS count", "3 AS digest"
    )
    filters = {"short": length("text") < 2, "copy": CorpusFilter.EXACT_COPY}
    audit_df = audit_filters(
        docs_df, filters, lit("all"), orders=[["copy", "short"], ["short", "copy"]]
    )
    assert audit_df.columns[3:] == [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "shapley",
    ]
    assert sorted(row[1:] for row in audit_df.collect()) == [
        ("copy>short", 1, 3, 2, 0, 1, 3),
        ("copy>short", 2, 2, 1, 1, 1, 3),
        ("short>copy", 1, 3, 2, 0, 1, 3),
        ("short>copy", 2, 2, 1, 1, 1, 3),
    ]


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    docs_df = create_documents_df(spark, [])
    filters = {"a": lit(True), "b": lit(False)}
    assert audit_filters(docs_df, filters, lit("")).collect() == []
    with pytest.raises(ValueError, match="every filter once"):
        audit_filters(docs_df, filters, lit(""), orders=["aa"])
    with pytest.raises(ValueError, match="not 9"):
        audit_filters(docs_df, dict.fromkeys("abcdefghi", lit(True)), lit(""))
