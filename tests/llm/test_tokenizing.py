"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerwatch.errors import InvalidInputError
from ledgerwatch.llm import jobs, piece_lattice
from ledgerwatch.llm.piece_lattice import parse_model
from ledgerwatch.llm.tokenizing import Tokenizer, find_best_states
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_sample_texts,
    table,
)


@pytest.fixture(scope="module")
def bpe_path():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram_path(bpe_path, tmp_path_factory):
    """Write the BPE vocabulary as a unigram model that collapses whitespace. Its synthetic scores sum without rounding."""
    model = ModelProto.FromString(bpe_path.read_bytes())
    rng = random.Random(5)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece in model.pieces:
        piece.score = -rng.randrange(1024, 4096) / 1024
    path = tmp_path_factory.mktemp("tokenizer") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return path


@pytest.fixture(scope="module")
def model(bpe_path):
    return parse_model(bpe_path.read_bytes())


@pytest.fixture(scope="module")
def library(bpe_path):
    return SentencePieceProcessor(model_file=str(bpe_path))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("ab ethn\n=-▁é𝔘"), min_size=1, max_size=5))
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(model.normalize(pa.array(texts)))
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_token_ids_do_not_depend_on_word_cache(bpe_path, library, monkeypatch):
    monkeypatch.setattr(piece_lattice, "_REMEMBERED_WORD_BYTES", 500)
    model = parse_model(bpe_path.read_bytes())
    rng = random.Random(4)
    for texts in [
        [""],
        *([prose(rng, 40), "", prose(rng, 3)] for _ in range(6)),
        ["x" * 900],
        [""],
    ] * 2:
        assert model.encode(
            model.normalize(pa.array(texts))
        ).to_pylist() == library.encode(texts, num_threads=1)
    assert 400 < len("".join(model._solved.words.to_pylist()).encode()) <= 500


def test_encoding_concatenated_pieces_matches_sentencepiece(model, library):
    rng = random.Random(3)
    vocabulary = list(model.ids)
    repeated_char_pieces = [
        piece for piece in vocabulary if len(set(piece)) == 1 < len(piece)
    ]
    texts = [
        "".join(rng.choices(pieces, k=3))
        for pieces in (vocabulary, repeated_char_pieces)
        for _ in range(3000)
    ]
    assert model.encode(model.normalize(pa.array(texts))).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_best_states_match_brute_force_search():
    rng = np.random.default_rng(6)
    for n_chunks in range(1, 8):
        state_counts = rng.integers(1, 4, n_chunks + 1)
        matrices = [rng.normal(size=state_counts[i : i + 2]) for i in range(n_chunks)]
        best_path = max(
            product(*map(range, state_counts)),
            key=lambda path: sum(
                matrix[path[i], path[i + 1]] for i, matrix in enumerate(matrices)
            ),
        )
        assert find_best_states(matrices) == list(best_path)


@pytest.mark.parametrize("chunk_chars", [32, 101])
def test_chunked_encoding_matches_full_text_encoding(spark, library, chunk_chars):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 2000),
        prose(rng, 300).replace(" ", ""),
        "a" * 777,
        "=" * 300,
        " " * 210 + "x",
    ]
    texts += [
        "".join(rng.choices("th e  \n😀𝔘漢=-", k=length))
        for length in (63, 64, 95, 96, 127, 500, 909)
    ]
    encoded_df = Tokenizer(spark).encode(create_documents_df(spark, texts), chunk_chars)
    assert dict(encoded_df.collect()) == dict(
        enumerate(text if text is None else library.encode(text) for text in texts)
    )


def test_chunked_unigram_encoding_finds_viterbi_path(spark, unigram_path):
    rng = random.Random(8)
    reference = SentencePieceProcessor(model_file=str(unigram_path))
    texts = [
        prose(rng, 500),
        prose(rng, 300).replace(" ", ""),
        "  short   one 𝔘 ",
        " " * 200,
    ]
    encoded = dict(
        Tokenizer(spark, str(unigram_path))
        .encode(create_documents_df(spark, texts), 40)
        .collect()
    )
    for doc_id, expected in enumerate(reference.encode(texts)):
        assert reference.decode(encoded[doc_id]) == reference.decode(expected)
        assert sum(map(reference.get_score, encoded[doc_id])) == sum(
            map(reference.get_score, expected)
        )


def test_sample_documents_round_trip(spark, small_dir, library):
    texts = read_sample_texts(small_dir)
    rows = jobs.token_round_trip(spark, small_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_decodes_special_and_invalid_token_ids(model, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        [1, *word_ids, 2],
        [],
        [lead_byte_id],
        [0, *word_ids],
        [library.piece_to_id("<0x20>"), *word_ids],
    ]
    decoded = model.decode(
        pa.array([*sequences, [-5], [10**6], [None], None], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *(library.decode(ids) or "" for ids in sequences),
        *[library.decode([0])] * 3,
        None,
    ]


def test_handles_null_and_duplicate_ids_and_column_collisions(spark, library):
    rows = [
        (None, "long text " * 20, "k"),
        (1, "long text " * 20, None),
        (1, "long text " * 20, None),
        (1, "x", "k"),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, key string").selectExpr(
        "*", "0 AS token_ids"
    )
    actual = Counter(
        (*row[:2], tuple(row.token_ids))
        for row in Tokenizer(spark).encode(docs_df, 32).collect()
    )
    assert actual == Counter(
        (doc_id, key, tuple(library.encode(text))) for doc_id, text, key in rows
    )


def test_handles_empty_input(spark):
    assert Tokenizer(spark).encode(table(spark, [])).collect() == []


def test_rejects_model_without_byte_fallback(bpe_path):
    model = ModelProto.FromString(bpe_path.read_bytes())
    model.trainer_spec.byte_fallback = False
    with pytest.raises(InvalidInputError, match="byte fallback"):
        parse_model(model.SerializeToString())
