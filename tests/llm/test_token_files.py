"""Tests that token files match the tokenizer library's full-text encoding and are readable without Spark."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.llm import jobs, token_ids
from ledgerwatch.llm.token_files import TokenFiles
from ledgerwatch.llm.token_ids import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_sample_texts,
    table,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def load_encoder(name=WORDS, by_word=True):
    return TextEncoder(
        resolve_tokenizer_path(None, name).read_text(encoding="utf-8"), by_word
    )


def reference_token_ids(texts, name=WORDS):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(None, name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("memory", [0, 2**20])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, memory):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", memory)
    # Synthetic test text, deliberately garbled.
    pieces = [
        *" \t\n\x0b\x1c\x85\u00a0\u2003aAİΣe1'.\u0301\u1100\u1161😀\x00",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    rng, encoder = random.Random(0), load_encoder()
    batches = [
        ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(1500)]
        for _ in range(2)
    ]
    for texts in [*batches, [None, " "], ["\u00a0"]]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts)


def test_sample_documents_match_reference(spark, small_dir):
    doc_ids, texts = zip(*sorted(read_sample_texts(small_dir).items()), strict=True)
    ids = [
        np.array([*doc_tokens, 2], "<u4") for doc_tokens in reference_token_ids(texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
        strict=False,
    )
    assert sorted(map(tuple, jobs.token_export(spark, small_dir).collect())) == list(
        expected
    )


@pytest.mark.parametrize(
    ("name", "end_id", "number_type"), [(WORDS, 2, "<u2"), (BYTES, 2**32 - 1, "<u4")]
)
def test_multipart_export_of_edge_cases_can_be_memory_mapped_without_spark(
    spark, folder, tmp_path, name, end_id, number_type
):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 60_000), *[prose(rng, 30) for _ in range(40)]]
    rows = [
        *enumerate(texts, start=-5),
        *[(2**62, "again and again")] * 400,
        *[(None, "no id")] * 3,
    ]
    docs_df = table(spark, rng.sample(rows, len(rows))).selectExpr(
        "*", "1 AS ids", "2 AS place", "3 AS start"
    )
    files = TokenFiles.write(
        docs_df,
        load_encoder(name, name == WORDS),
        end_id,
        folder / "a b%20",
        part_bytes=30_000,
    )
    expected = [
        [*doc_tokens, end_id]
        for doc_tokens in reference_token_ids([text for _, text in rows], name)
    ]
    starts = list(accumulate(map(len, expected), initial=0))

    actual_rows = TokenFiles.open(files.folder).documents().orderBy("start").collect()
    assert [(row.doc_id, row.start, row.ids) for row in actual_rows] == [
        (doc_id, start, ids)
        for (doc_id, _), start, ids in zip(rows, starts, expected, strict=False)
    ]
    parts = sorted(files.manifest().collect())
    assert len(parts) > 5 and max(part.n_documents for part in parts) < 200
    tokens = [
        np.memmap(tmp_path / "a b%20" / f"{part.name}.tokens", number_type, "r")
        for part in parts
    ]
    offsets = [
        np.memmap(tmp_path / "a b%20" / f"{part.name}.offsets", "<u8", "r")[:-1]
        + part.base
        for part in parts
    ]
    assert np.concatenate(tokens).tolist() == [
        token for ids in expected for token in ids
    ]
    assert np.concatenate(offsets).tolist() == starts[:-1]


def test_ignores_orphan_files_and_detects_truncation(spark, folder, tmp_path):
    files = TokenFiles.write(
        create_documents_df(spark, ["one", "two"]), load_encoder(), 2, folder / "ids"
    )
    (part_path,) = (tmp_path / "ids").glob("*.tokens")
    part_path.with_name("part-0000000-lost.tokens").write_bytes(b"\x01\x00")
    assert files.documents().count() == 2
    part_path.write_bytes(part_path.read_bytes()[:-2])
    with pytest.raises(PythonException, match="manifest"):
        files.documents().collect()


def test_handles_empty_input_and_rejects_invalid_usage(spark, folder, monkeypatch):
    with pytest.raises(MissingInputError):
        TokenFiles.open(folder / "ids")
    assert (
        TokenFiles.write(
            create_documents_df(spark, []), load_encoder(), 2, folder / "ids"
        )
        .documents()
        .collect()
        == []
    )
    with pytest.raises(InvalidInputError, match="never overwritten"):
        TokenFiles.write(
            create_documents_df(spark, []), load_encoder(), 2, folder / "ids"
        )
    with pytest.raises(InvalidInputError, match="word by word"):
        load_encoder(BYTES)
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        load_encoder()
