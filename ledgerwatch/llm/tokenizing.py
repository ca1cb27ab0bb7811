"""SentencePiece encoding and decoding, with long documents distributed across tasks by a max-plus scan.

A long text is split into chunks at fixed offsets, which may fall inside a piece. The *state* at such a boundary is the
piece that covers it. Each chunk yields a transfer matrix: the weight of its best path from every entry state to every
exit state (see ``piece_lattice``). Max-plus products are associative, so a tree reduction finds the boundary states on
the best path through the whole text. Given those states, each chunk is backtraced independently. A short text is a
single chunk with known entry and exit states, and is backtraced in its own partition, without a shuffle.
"""

import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    make_valid_utf8,
    octet_length,
    sha2,
    when,
)

from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.llm.piece_lattice import LATTICE_BYTES, PieceModel, parse_model
from ledgerwatch.llm.text import (
    slice_by_size,
    flat,
    to_struct_array,
    make_text_udf,
    slice_by_text_bytes,
)
from ledgerwatch.llm.token_ids import resolve_tokenizer_path
from ledgerwatch.session import broadcast_model, get_task_count

CHUNK_CHARS = 2**14

_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_BATCH_IDS = 2**20
_WORD_END_PATTERN = re.compile("(?<=[^ ]) ")


class _BoundaryState(NamedTuple):
    start: int
    end: int
    piece: int


def _get_boundary_states(
    model: PieceModel, text: str, boundary: int
) -> list[_BoundaryState]:
    """Return the pieces that could cover the character at ``boundary``."""
    max_piece_len = model.longest
    states = [
        _BoundaryState(start, end, model.ids[text[start:end]])
        for start in range(max(boundary - max_piece_len + 1, 0), boundary + 1)
        for end in range(boundary + 1, min(start + max_piece_len, len(text)) + 1)
        if text[start:end] in model.ids
    ]
    return (
        states
        if text[boundary] in model.ids
        else [*states, _BoundaryState(boundary, boundary + 1, model.unknown)]
    )


def transfer_matrix(
    model: PieceModel, text: str, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry state's lookback from ``start``, and the best entry-to-exit path weights up to a constant.
    The chunk is ``text[start:end]``; the rest of ``text`` is context. The last chunk's only exit is the end of text.
    """
    if first_word_end := _WORD_END_PATTERN.search(text, start + 1, end):
        # Skip whole words inside the chunk: they add the same weight to every path.
        last_word_end = len(text[: text.rindex(" ", 0, end)].rstrip(" "))
        text, end = text[: first_word_end.start()] + text[last_word_end:], end - (
            last_word_end - first_word_end.start()
        )
    is_last = end == len(text)
    exits = _BoundaryState(
        *np.array(
            [(end, end, model.unknown)]
            if is_last
            else _get_boundary_states(model, text, end)
        ).T
    )

    def compute_rows(entries: _BoundaryState) -> np.ndarray:
        paths = model.best_paths(
            pa.array([text[entry_end:end] for entry_end in entries.end]), entries.piece
        )
        exit_indices = (paths.starts[:-1] - entries.end)[:, None] + exits.start
        rows = paths.best[exit_indices]
        if not is_last:
            rows += model.edge_weights(
                paths.last[exit_indices].ravel(), np.tile(exits.piece, len(rows))
            ).reshape(rows.shape)
        if start == 0:
            rows += model.edge_weights(
                np.full(len(rows), model.unknown), entries.piece
            )[:, None]
        return rows

    states = _get_boundary_states(model, text, start)
    groups = batched(states, LATTICE_BYTES // len(text) + 1)
    return start - np.array(states)[:, 0], np.vstack(
        [compute_rows(_BoundaryState(*np.array(group).T)) for group in groups]
    )


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring, where max replaces addition and addition replaces product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary: reduce adjacent matrices pairwise, then backtrack top-down."""
    if len(matrices) == 1:
        return list(divmod(int(matrices[0].argmax()), matrices[0].shape[1]))
    pairs = list(batched(matrices, 2))
    outer_states = find_best_states(
        [max_plus_matmul(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    )
    states = outer_states[:1]
    for pair, exit_state in zip(pairs, outer_states[1:], strict=True):
        if len(pair) == 2:
            states.append(int((pair[0][states[-1]] + pair[1][:, exit_state]).argmax()))
        states.append(exit_state)
    return states


def _cuts(chunks: pa.Table) -> pa.Table:
    """Return how far each chunk of one text must move its start and end back to align with piece boundaries."""
    chunks = chunks.sort_by("chunk")
    lookbacks = chunks["backs"].to_pylist()
    weights = (matrix.values.to_numpy() for matrix in flat(chunks["matrix"]))
    states = find_best_states(
        [
            matrix.reshape(len(candidates), -1)
            for matrix, candidates in zip(weights, lookbacks, strict=True)
        ]
    )
    shifts = np.array(
        [
            *(
                candidates[state]
                for candidates, state in zip(lookbacks, states, strict=False)
            ),
            0,
        ],
        np.int32,
    )
    return pa.table(
        {
            "key": chunks["key"],
            "chunk": chunks["chunk"],
            "early": shifts[:-1],
            "short": shifts[1:],
        }
    )


class Tokenizer:
    """A broadcast SentencePiece model. Ids match those of the SentencePiece library, without BOS and EOS tokens."""

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        """``model_path`` is read by the calling process. It defaults to the 32k model under TOKENIZER_DIR."""
        model = parse_model(
            resolve_tokenizer_path(model_path, _DEFAULT_MODEL_FILE).read_bytes()
        )
        self._longest = model.longest
        self._shared: Broadcast = broadcast_model(spark, model)

    def encode(
        self, docs: DataFrame, chunk_chars: int = CHUNK_CHARS, verify: bool = False
    ) -> DataFrame:
        """Replace ``text`` with ``token_ids``. With ``verify``, add ``round_trip``: whether they decode to the text.

        A null text produces nulls, and an empty text an empty array. Invalid UTF-8 is replaced with U+FFFD. All rows
        and all other columns are preserved. The result does not depend on ``chunk_chars``, except for tie-breaking
        between equally scored paths of a unigram model.
        """
        if chunk_chars < 2 * self._longest:
            raise ValueError(f"a chunk needs at least {2 * self._longest} characters")
        model_bc = self._shared
        output_cols = ["token_ids", "round_trip"] if verify else ["token_ids"]

        def encode_whole(texts: pa.Array) -> pa.Array:
            ids = model_bc.value.encode(model_bc.value.normalize(texts))
            return to_struct_array(
                token_ids=ids,
                round_trip=pc.equal(
                    model_bc.value.decode(ids) if verify else None, texts
                ),
            )

        docs = docs.drop(*output_cols)
        text = make_valid_utf8("text")
        is_long = (octet_length("text") > 2 * chunk_chars).eqNullSafe(True)
        short_docs = (
            docs.filter(~is_long)
            .withColumn(
                "token_ids",
                make_text_udf(encode_whole, "token_ids array<int>, round_trip boolean")(
                    text
                ),
            )
            .withColumns(
                {
                    name: when(col("text").isNotNull(), col(f"token_ids.{name}"))
                    for name in output_cols
                }
            )
        )

        long_docs = docs.filter(is_long)
        text_hash = sha2(text, 256)
        encoded = self._encode_in_chunks(
            long_docs.select(text_hash.alias("key"), text.alias("text")), chunk_chars
        )
        verified = encoded.withColumn(
            "round_trip", sha2(self.decode("token_ids"), 256) == col("key")
        )
        long_docs = long_docs.withColumn("text", text_hash).join(
            verified.select(col("key").alias("text"), *output_cols), "text"
        )
        return short_docs.unionByName(long_docs).drop("text")

    def _encode_in_chunks(self, texts: DataFrame, chunk_chars: int) -> DataFrame:
        """Encode ``text`` chunk by chunk, and return the ``token_ids`` for each distinct ``key``."""
        model_bc, overlap = self._shared, self._longest

        def split_into_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    text = model_bc.value.normalize(batch["text"][row : row + 1])[
                        0
                    ].as_py()
                    starts = np.arange(0, max(len(text), 1), chunk_chars)
                    context_starts, ends = np.maximum(starts - overlap, 0), np.minimum(
                        starts + chunk_chars, len(text)
                    )
                    chunks = [
                        text[context_start : end + overlap]
                        for context_start, end in zip(context_starts, ends, strict=True)
                    ]
                    keys = pa.repeat(batch["key"][row], len(chunks))
                    positions = {
                        "chunk": starts // chunk_chars,
                        "start": starts - context_starts,
                        "end": ends - context_starts,
                    }
                    yield pa.record_batch({"key": keys, **positions, "text": chunks})

        def compute_transfer_matrices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            empty_result = (np.zeros(1, np.int64), np.zeros((1, 1)))
            for batch in batches:
                for sub_batch in (
                    batch[rows] for rows in slice_by_text_bytes(batch["text"])
                ):
                    cached_transfer_matrix = cache(
                        partial(transfer_matrix, model_bc.value)
                    )
                    chunks = sub_batch.select(["text", "start", "end"]).to_pylist()
                    results = [
                        (
                            cached_transfer_matrix(**chunk)
                            if chunk["text"]
                            else empty_result
                        )
                        for chunk in chunks
                    ]
                    lookbacks, matrix = (
                        values_to_list_array(
                            np.concatenate(arrays, axis=None),
                            [array.size for array in arrays],
                        )
                        for arrays in zip(*results, strict=True)
                    )
                    yield sub_batch.select(["key", "chunk"]).append_column(
                        "backs", lookbacks
                    ).append_column("matrix", matrix)

        backtrace = make_text_udf(
            lambda chunk_texts: model_bc.value.encode(chunk_texts), "array<int>"
        )
        chunks = (
            texts.distinct()
            .mapInArrow(
                split_into_chunks,
                "key string, chunk long, start long, end long, text string",
            )
            .filter("key IS NOT NULL AND chunk IS NOT NULL")
            .repartition(get_task_count(texts.sparkSession), "key", "chunk")
        )
        matrices = chunks.mapInArrow(
            compute_transfer_matrices,
            "key string, chunk long, backs array<long>, matrix array<double>",
        )
        boundary_shifts = matrices.groupBy("key").applyInArrow(
            _cuts, "key string, chunk long, early int, short int"
        )
        aligned_text = expr(
            "substring(text, start - early + 1, end - short - (start - early))"
        )
        return (
            chunks.join(boundary_shifts, ["key", "chunk"])
            .select("key", "chunk", backtrace(aligned_text).alias("ids"))
            .groupBy("key")
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(chunk, ids))).ids) AS token_ids"
                )
            )
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode a column of token ids to text, preserving nulls.

        The result matches the original text up to the model's normalization; U+2581 always decodes to a space. Control
        pieces are dropped, unknown ids decode to the model's unknown marker, and invalid byte sequences to U+FFFD.
        """
        model_bc = self._shared

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            row_slices = slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy() + 1, _BATCH_IDS
            )
            return pa.concat_arrays(
                [model_bc.value.decode(id_lists[rows]) for rows in row_slices]
            )

        return arrow_udf(decode_batch, "string")(token_ids)
