"""Tests that shards stay balanced and results complete when duplicates of one row dominate the corpus."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ledgerwatch.llm.jaccard import jaccard_components
from ledgerwatch.llm.language_model import LanguageModelConfig, score_documents
from ledgerwatch.llm.repeats import with_repeated_spans
from ledgerwatch.llm.shards import ShardedCorpus
from tests.llm.corpus import prose, table

SHARD_BYTES = 100_000
TEXTS = [prose(random.Random(n), 40) for n in range(100)]
N_REPEATS = 900


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [*enumerate(TEXTS), *[(500, TEXTS[7])] * N_REPEATS]).cache()


def test_duplicate_rows_do_not_skew_shards(docs):
    shards = ShardedCorpus.of_size(docs, SHARD_BYTES)
    shard_sizes = Counter(row.address for row in shards.rows.collect())
    assert shard_sizes.total() == len(TEXTS) + N_REPEATS
    assert (
        len(shard_sizes) == shards.count >= 7
        and max(shard_sizes.values()) < 2 * shard_sizes.total() / shards.count
    )


def test_duplicates_share_a_connected_component(docs):
    rows = (
        jaccard_components(docs, shard_bytes=SHARD_BYTES)
        .select("doc_id", "component_id")
        .collect()
    )
    assert Counter(map(tuple, rows)) == {(n, n): 1 for n in range(len(TEXTS))} | {
        (500, 7): N_REPEATS
    }


def test_each_duplicate_has_exactly_one_repeated_span(docs):
    rows = with_repeated_spans(docs, shard_bytes=SHARD_BYTES).collect()
    actual = Counter((row.doc_id, *map(tuple, row.repeated)) for row in rows)
    assert actual == {(n,): 1 for n in range(len(TEXTS))} | {
        (500, (0, len(TEXTS[7].encode()))): N_REPEATS
    }


def test_each_duplicate_is_counted_and_scored(docs):
    rows = score_documents(
        docs, lit(True), LanguageModelConfig(n_rounds=1), SHARD_BYTES
    ).collect()
    assert len(rows) == len(TEXTS) + N_REPEATS
    assert {(row.n_tokens, row.n_known, row.train_tokens) for row in rows} == {
        (41, 41, 41 * len(rows))
    }
