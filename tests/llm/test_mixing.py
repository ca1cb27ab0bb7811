"""Tests for source mixing: targets against hand-computed values or exact fractions, and sampling properties."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, expr

from ledgerwatch.llm import jobs
from ledgerwatch.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import read_sample_table, table

DOCS_SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)),
            cycle([1, 2, 3]),
            strict=False,
        )
    )
    capped = {}
    while True:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[s] for s in sizes if s not in capped),
        )
        targets = {
            source: budget_per_weight * weight for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def assert_mix_matches_targets(rows, documents):
    doc_sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in documents
    }
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc_id, _, source in documents:
        source_sizes[source] += doc_sizes[doc_id]
    for row in rows:
        rows_by_source[row.source].append(row)
    assert {row.doc_id: row.size for row in rows} == doc_sizes and len(rows) == len(
        documents
    )
    for source, target in expected_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // max(source_sizes[source], 1)
        assert all(
            row.taken in (epochs * row.size, min(epochs + 1, 3) * row.size)
            for row in source_rows
        )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sources = (
        ["Z"] * 900
        + ["a"] * 70
        + ["é"] * 2
        + ["😀"] * 40
        + ["\uffff"] * 5
        + [None] * 30
    )
    documents = [(n, "w\t" * (n % 9), source) for n, source in enumerate(sources)] + [
        (-1, None, "empty")
    ]
    rows = (
        jobs.plan_standard_mix(table(spark, documents, DOCS_SCHEMA)).report().collect()
    )
    assert_mix_matches_targets(rows, documents)
    rerun = jobs.plan_standard_mix(
        table(spark, documents[::-1], DOCS_SCHEMA).repartition(5)
    )
    assert sorted(rerun.report().collect()) == sorted(rows)
    sampled_counts = Counter(row.doc_id for row in rerun.documents().collect())
    assert sampled_counts == {row.doc_id: row.copies for row in rows if row.copies}


def test_mixes_sample_documents_without_python_udfs(spark, small_dir):
    result_df = jobs.source_mix(spark, small_dir)
    documents = (
        read_sample_table(small_dir).select(["doc_id", "text", "source"]).to_pylist()
    )
    assert_mix_matches_targets(
        result_df.collect(), [tuple(row.values()) for row in documents]
    )
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in physical_plan
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_quality_weights_determine_sampling_probability(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'s' AS source"
    )
    quality = expr("element_at(array(1, 4, 0, NULL), int(doc_id % 4) + 1)")
    plan = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (1,)), quality, budget_share=0.05
    )
    sampled_counts = Counter(
        row.doc_id % 4 for row in plan.report().where("taken > 0").collect()
    )
    # Sampling keys below t = 0.0428 fill the budget: 5000 (1 - exp(-t)) = 210 and 5000 (1 - exp(-4 t)) = 790.
    assert (
        sampled_counts.total() == 1000
        and set(sampled_counts) == {0, 1}
        and 170 < sampled_counts[0] < 250
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    documents = [(1, "a b", "x")] * 4 + [
        (None, "c d", "y"),
        (2, "", "y"),
        (3, "e " * 10, "unweighted"),
    ]
    docs_df = table(spark, documents, DOCS_SCHEMA).selectExpr(
        "*", "7 AS copies", "8 AS size", "9 AS row"
    )
    plan = plan_mix(
        docs_df,
        table(
            spark,
            [("x", 7.0), ("y", 3.0), ("absent", 5.0)],
            "source string, weight double",
        ),
    )
    sampled_counts = Counter(map(tuple, plan.documents().collect()))
    assert sampled_counts == {
        (1, "a b", "x", 7, 8, 9): 7,
        (None, "c d", "y", 7, 8, 9): 3,
    }


def test_sampling_cutoff_is_exact_for_duplicates_across_partitions(spark):
    docs_df = spark.range(0, 3000, numPartitions=7).selectExpr(
        "bigint(NULL) AS doc_id", "'a b' AS text", "'s' AS source"
    )
    plan = plan_mix(
        docs_df,
        table(spark, [("s", 1.0)], "source string, weight double"),
        budget_share=1.4,
    )
    assert Counter(row.copies for row in plan.report().collect()) == {2: 1200, 1: 1800}


@pytest.mark.parametrize("documents", [[], [(1, None, None)]])
def test_handles_empty_corpus(spark, documents):
    rows = (
        jobs.plan_standard_mix(table(spark, documents, DOCS_SCHEMA)).report().collect()
    )
    assert [(row.target, row.taken) for row in rows] == [(0, 0)] * len(documents)


def test_sampling_matches_sort_and_prefix_sum_with_skewed_document_sizes(spark):
    documents = [(n, "w " * (1 + n * 37 % 900), "abc"[n % 3]) for n in range(300)] + [
        (300, "w " * 200_000, "b")
    ]
    docs_df = table(spark, documents, DOCS_SCHEMA)
    plan = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, (1, 2, 3)),
        quality=col("doc_id") % 5 + 1,
    )
    sorted_rows = sorted(plan.sized.collect(), key=lambda row: row.draw.key)
    source_sizes = Counter()
    expected = {}
    for row in sorted_rows:
        source_sizes[row.group.source] += row.size
    for source, target in expected_targets(source_sizes).items():
        epochs, remaining_budget = divmod(target, source_sizes[source])
        for row in (row for row in sorted_rows if row.group.source == source):
            expected[row.draw.identity.doc_id] = epochs + (
                2 * remaining_budget > row.size
            )
            remaining_budget -= row.size
    assert dict(plan.report().select("doc_id", "copies").collect()) == expected
