"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm import jobs, repeats
from ledgerwatch.llm.collection_index import build_index
from ledgerwatch.llm.repeats import (
    remove_spans_as_bytes,
    remove_spans_as_text,
    with_repeated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_documents_df,
    prose,
    read_sample_texts,
    table,
)


def expected_spans(texts, length):
    seen, spans = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        windows = [
            content[offset : offset + length]
            for offset in range(len(content) - length + 1)
        ]
        duplicate_mask = bytearray(len(content))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + length] = b"x" * length
        spans[doc_id] = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        seen.update(windows)
    return spans


def remove_spans(text, spans):
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=12).map(bytes),
        min_size=1,
        max_size=20,
    )
)
def test_index_matches_naive_suffix_sort(strings):
    strings.sort(key=len, reverse=True)
    matrix = np.array(
        [list(string.ljust(len(strings[0]), b"\1")) for string in strings], np.uint8
    )
    index = build_index(matrix, np.array([len(string) for string in strings]))

    suffixes = sorted(
        (string[offset:], row, offset)
        for row, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    assert list(zip(index.string, index.offset, strict=True)) == [
        suffix[1:] for suffix in suffixes
    ]
    for rank, (suffix, row, offset) in enumerate(suffixes):
        assert index.common_prefix[rank] == (
            rank and len(os.path.commonprefix([suffixes[rank - 1][0], suffix]))
        )
        assert not offset or index.preceding[rank] == strings[row][offset - 1]


@pytest.mark.parametrize(
    ("length", "crowded_from"), [(50, 20_000), (50, 5), (7, 100), (300, 20_000)]
)
def test_spans_match_sliding_window_reference(spark, length, crowded_from):
    rng = random.Random(4)
    passage = prose(rng, 90)
    long_text = prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 900),
        "a" * 70_000,
        "a" * 49,
        "a" * 50,
        "ab " * 400,
    ]
    texts += [
        "ab " * 30,
        "x" * 49 + "y",
        "z" + "x" * 49,
        "é" * 40,
        "è" + "é" * 30 + "ê",
        passage * 3,
    ]
    texts += [
        f"{prose(rng, n % 7)} {passage[n : 40 + 9 * n]} {prose(rng, n % 5)}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    spans_df = with_repeated_spans(
        create_documents_df(spark, texts),
        length,
        crowded_from=crowded_from,
        shard_bytes=100_000,
    )
    rows = spans_df.withColumn(
        "kept", remove_spans_as_bytes("text", "repeated")
    ).collect()

    expected = expected_spans(dict(enumerate(texts)), length)
    assert {
        row.doc_id: [tuple(span) for span in row.repeated] for row in rows
    } == expected
    assert all(row.kept == remove_spans(row.text, expected[row.doc_id]) for row in rows)


def test_spans_do_not_depend_on_fragment_read_order(spark, configure, monkeypatch):
    monkeypatch.setattr(repeats, "_FRAGMENTS_PER_ROW", 20)
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    text = prose(random.Random(5), 500)
    actual = dict(
        with_repeated_spans(create_documents_df(spark, [text, text]))
        .select("doc_id", "repeated")
        .collect()
    )
    assert actual == {0: [], 1: [(0, len(text.encode()))]}


def test_frequent_duplicates_are_stored_compactly_in_small_row_groups(
    spark, monkeypatch
):
    released_dfs = []
    monkeypatch.setattr(repeats, "_FRAGMENTS_PER_ROW", 10_000)
    monkeypatch.setattr(repeats, "release", released_dfs.append)
    text = prose(random.Random(6), 100)
    n_bytes = len(text.encode())
    spans_df = with_repeated_spans(
        create_documents_df(spark, [text] * 200), crowded_from=5
    )
    assert dict(spans_df.select("doc_id", "repeated").collect()) == {
        n: [(0, n_bytes)] if n else [] for n in range(200)
    }

    (fragments_df,) = (df for df in released_dfs if "use_form" in df.columns)
    assert fragments_df.selectExpr("sum(size(use_form))").first()[0] < 200 * n_bytes / 5
    footers = [pq.read_metadata(path) for path in fragments_df.inputFiles()]
    row_group_sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) > 4 and max(row_group_sizes) <= 2


def test_sample_documents_match_reference(spark, small_dir):
    texts = read_sample_texts(small_dir)
    expected = []
    for doc_id, spans in expected_spans(texts, 50).items():
        deduplicated = remove_spans(texts[doc_id], spans)
        n_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, jobs.repeated_passages(spark, small_dir).collect()))
        == expected
    )


def test_text_removal_respects_utf8_character_boundaries(spark):
    spans_df = with_repeated_spans(
        create_documents_df(spark, ["ä12345é", "Ĥ12345èx", None]), 6
    )
    deduplicated_df = spans_df.select(
        "doc_id", remove_spans_as_text("text", "repeated")
    )
    assert dict(deduplicated_df.collect()) == {0: "ä12345é", 1: "x", 2: None}


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [
        (None, "abcdef"),
        (1, "abcdef"),
        (1, "abcdef!"),
        (2, "-abcd-"),
        (2, "-abcd-"),
        (2, "cdef"),
        (None, None),
    ]
    docs_df = table(spark, rows).selectExpr(
        "*", "'v' AS version", "'s' AS spans", "0 AS repeated"
    )
    result_df = with_repeated_spans(docs_df, 4)
    assert result_df.columns == ["doc_id", "text", "version", "spans", "repeated"]
    spans_by_text = {"-abcd-": ((1, 5),), "cdef": ((0, 4),)}
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.repeated)))
        for row in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, text, spans_by_text.get(text, ())) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "texts",
    [[], ["too short"], ["long enough to have a window, but alone in this corpus"]],
)
def test_returns_no_spans_without_duplicates(spark, texts):
    assert [
        row.repeated
        for row in with_repeated_spans(create_documents_df(spark, texts)).collect()
    ] == [[]] * len(texts)
