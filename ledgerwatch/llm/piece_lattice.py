"""Vectorized SentencePiece segmentation using Viterbi (max-plus) search over a lattice.

Each lattice edge is a piece. In a unigram model, the edge weight is the piece's score. A BPE model has no such scores,
but a piece sequence is the BPE encoding of its text if and only if every adjacent pair is unchanged when encoded on
its own (Berglund and van der Merwe, 2023). A BPE edge therefore has weight 0 after a compatible piece and negative
infinity after any other, and the only path with finite weight is the encoding.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerwatch.errors import InvalidInputError
from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.llm.text import (
    from_byte_buffer,
    slice_by_size,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
)

# SentencePiece escapes spaces with this character. This module represents both as a plain space.
_SPACE_MARKER = "▁"

# Approximate number of bytes of text per lattice batch.
LATTICE_BYTES = 2**18

_PAIR_CACHE_SIZE = 2_097_143
_REMEMBERED_WORD_BYTES = 2**21
_CODE_BITS = 21
_SEPARATOR = 2**_CODE_BITS - 1

# SentencePiece scores an out-of-vocabulary character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class _ViterbiPaths(NamedTuple):
    """Score and last piece of the best path to each position. A string has a start position plus one per character."""

    starts: np.ndarray
    best: np.ndarray
    last: np.ndarray


class _MergeStep(NamedTuple):
    """One state in a string's BPE merge history: its first and last parts, and the score of the next merge."""

    first: str
    last: str
    score: float


class _BpeMerger:
    """BPE's rule: merge the best-scoring neighbours, the leftmost of equals, again and again."""

    def __init__(self, scores: dict[str, float]):
        self._scores, self._histories = scores, {}

    def _history(self, text: str) -> list[_MergeStep]:
        if text not in self._histories:
            parts, steps = list(text) or [""], []
            while not steps or steps[-1].score > -inf:
                scores = [
                    self._scores.get(a + b, -inf) for a, b in pairwise(parts)
                ] or [-inf]
                best_index = scores.index(max(scores))
                steps.append(_MergeStep(parts[0], parts[-1], scores[best_index]))
                parts[best_index : best_index + 2] = [
                    "".join(parts[best_index : best_index + 2])
                ]
            self._histories[text] = steps
        return self._histories[text]

    def keeps_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these two pieces.

        Each side follows its own merge history until a merge crosses the boundary between them.
        """
        left_steps = self._history(left)
        right_steps = self._history(right)
        if left_steps[-1].last != left or right_steps[-1].first != right:
            return False
        left_index = right_index = 0
        while left and right:
            left_step = left_steps[left_index]
            right_step = right_steps[right_index]
            boundary_score = self._scores.get(left_step.last + right_step.first, -inf)
            if boundary_score > left_step.score and boundary_score >= right_step.score:
                return False
            if left_step.score == right_step.score == -inf:
                break
            if left_step.score >= right_step.score:
                left_index += 1
            else:
                right_index += 1
        return True


@dataclass
class _WordCache:
    """Bounded cache of the first words a process encodes and their ids. These cover most high-frequency words."""

    words: pa.StringArray
    ids: pa.ListArray

    def grow_to(self, words: pa.StringArray, ids: pa.ListArray) -> None:
        """Copy as many of ``words`` as fit into the cache. ``words`` must start with the words already cached."""
        n_cacheable = (
            np.searchsorted(to_byte_buffer(words)[1], _REMEMBERED_WORD_BYTES, "right")
            - 1
        )
        if n_cacheable > len(self.words):
            self.words, self.ids = words.take(np.arange(n_cacheable)), ids.take(
                np.arange(n_cacheable)
            )


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with byte fallback. ``unknown`` stands for a character that is no piece, and a path's start."""

    spellings: list[str]
    ids: dict[str, int]
    scores: np.ndarray
    is_bpe: bool
    unknown: int
    byte_ids: np.ndarray
    surfaces: pa.BinaryArray
    adds_prefix: bool
    normalizer: SentencePieceProcessor | None
    trie_edges: pd.Index
    trie_pieces: np.ndarray
    lengths: np.ndarray

    @cached_property
    def _recent_pairs(self) -> np.ndarray:
        """Direct-mapped cache for ``keeps_apart``. Each entry packs a piece pair's key with the result in the lowest bit."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    @cached_property
    def _merging(self) -> _BpeMerger:
        return _BpeMerger(
            {
                piece_text: float(self.scores[piece_id])
                for piece_text, piece_id in self.ids.items()
            }
        )

    @cached_property
    def _solved(self) -> _WordCache:
        return _WordCache(pa.array([], pa.string()), pa.array([], pa.list_(pa.int32())))

    @property
    def longest(self) -> int:
        """Length of the longest piece, in characters."""
        return int(self.lengths.max())

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization and replace space markers with plain spaces."""
        if self.normalizer:
            texts = pa.array(
                map(self.normalizer.normalize, texts.to_pylist()), pa.string()
            )
        elif self.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, _SPACE_MARKER, " ")

    def edge_weights(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the edge weight of each piece given its predecessor in ``before``."""
        if not self.is_bpe:
            return self.scores[pieces]
        pair_keys = before.astype(np.int64) * len(self.spellings) + pieces
        entries = self._recent_pairs[pair_keys % _PAIR_CACHE_SIZE]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            left, right = (
                [self.spellings[piece_id] for piece_id in side]
                for side in np.divmod(new_keys, len(self.spellings))
            )
            new_entries = 2 * new_keys + np.fromiter(
                map(self._merging.keeps_apart, left, right), bool, len(new_keys)
            )
            self._recent_pairs[new_keys % _PAIR_CACHE_SIZE], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return np.array([-np.inf, 0.0])[entries & 1]

    def _edges(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk the trie from all positions at once and return each edge's end position and piece id, shortest first."""
        ends = np.flatnonzero(code_points != _SEPARATOR).astype(np.int32)
        nodes, edges = np.full(len(ends), -1), []
        while not edges or len(ends):
            nodes = self.trie_edges.get_indexer(
                ((nodes + 1) << _CODE_BITS) + code_points[ends]
            )
            pieces = self.trie_pieces[nodes]
            matches = np.flatnonzero(pieces != self.unknown) if edges else slice(None)
            edges.append((ends[matches], pieces[matches]))
            active = np.flatnonzero(nodes >= 0)
            ends, nodes = ends[active] + 1, nodes[active]
        return tuple(map(np.concatenate, zip(*edges, strict=True)))

    def best_paths(self, strings: pa.Array, before: np.ndarray | int) -> _ViterbiPaths:
        """Run the Viterbi forward pass over all strings, column by column. ``before`` is the piece preceding each string."""
        n_chars = pc.utf8_length(strings).to_numpy()
        starts = sizes_to_offsets(n_chars + 1)
        code_points = np.frombuffer(
            to_byte_buffer(strings)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        ends, pieces = self._edges(
            np.insert(code_points, sizes_to_offsets(n_chars), _SEPARATOR)
        )
        columns = concat_ranges(n_chars + 1).astype(
            np.min_scalar_type(n_chars.max(initial=0))
        )[ends]
        order = np.argsort(columns, kind="stable")

        best_scores = np.full(starts[-1], -np.inf)
        last_pieces = np.full(starts[-1], self.unknown, np.int32)
        best_scores[starts[:-1]], last_pieces[starts[:-1]] = 0, before
        for low, high in pairwise(np.cumsum(np.bincount(columns)).tolist()):
            edge_ends = ends[order[low:high]].astype(np.intp)
            edge_pieces = pieces[order[low:high]]
            edge_starts = edge_ends - self.lengths[edge_pieces]
            path_scores = best_scores[edge_starts] + self.edge_weights(
                last_pieces[edge_starts], edge_pieces
            )
            np.maximum.at(best_scores, edge_ends, path_scores)
            best_edges = np.flatnonzero(path_scores == best_scores[edge_ends])
            last_pieces[edge_ends[best_edges]] = edge_pieces[best_edges]
        return _ViterbiPaths(starts, best_scores, last_pieces)

    def _backtrace(self, strings: pa.Array) -> pa.ListArray:
        paths = self.best_paths(strings, self.unknown)
        is_start, is_piece_end = np.zeros((2, len(paths.last)), bool)
        is_start[paths.starts[:-1]] = True
        positions = paths.starts[1:] - 1
        while len(positions := positions[~is_start[positions]]):
            is_piece_end[positions] = True
            positions = positions - self.lengths[paths.last[positions]]

        data, offsets = to_byte_buffer(strings)
        is_lead_byte = data & 0xC0 != 0x80
        byte_to_position = np.flatnonzero(~is_start)[np.cumsum(is_lead_byte) - 1]
        pieces = paths.last[byte_to_position]
        emit_indices = np.flatnonzero(
            is_piece_end[byte_to_position] & (is_lead_byte | (pieces == self.unknown))
        )
        ids = np.where(
            pieces[emit_indices] == self.unknown,
            self.byte_ids[data[emit_indices]],
            pieces[emit_indices],
        )
        return values_to_list_array(
            ids, np.diff(np.searchsorted(emit_indices, offsets))
        )

    def encode(self, normalized: pa.Array) -> pa.ListArray:
        """Encode normalized texts as token ids. Pieces never cross word boundaries, so each distinct word is encoded once."""
        data, offsets = to_byte_buffer(normalized)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache = self._solved
        words = pa.concat_arrays(
            [cache.words, from_byte_buffer(data, word_offsets).view(pa.string())]
        ).dictionary_encode()
        codes = words.indices[len(cache.words) :]
        new_words = words.dictionary[len(cache.words) :]
        batches = slice_by_size(np.diff(to_byte_buffer(new_words)[1]), LATTICE_BYTES)
        encodings = pa.concat_arrays(
            [cache.ids, *(self._backtrace(new_words[batch]) for batch in batches)]
        )
        cache.grow_to(words.dictionary, encodings)
        ids_per_word = encodings.take(codes)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(np.searchsorted(word_offsets, offsets)),
            ids_per_word.values,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Out-of-vocabulary ids decode as the unknown piece."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown)
        data, offsets = to_byte_buffer(self.surfaces.take(ids))
        text_offsets = offsets[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        first_ids = np.append(ids, self.unknown)[
            np.searchsorted(offsets, text_offsets[:-1], "right") - 1
        ]
        texts = [
            text[
                self.adds_prefix and self.spellings[first_id].startswith(" ") :
            ].decode(errors="replace")
            for text, first_id in zip(
                from_byte_buffer(data, text_offsets).to_pylist(), first_ids, strict=True
            )
        ]
        return pa.array(
            texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        )


def parse_model(serialized: bytes) -> PieceModel:
    """Read a SentencePiece model: BPE or unigram, with byte fallback, and with no piece that spans two words."""
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    piece_texts = [
        p.piece.replace(_SPACE_MARKER, " ") if p.type == piece_types.NORMAL else ""
        for p in model.pieces
    ]
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    if (
        trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not trainer_spec.byte_fallback
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
        or any(" " in piece_text.lstrip(" ") for piece_text in piece_texts)
    ):
        raise InvalidInputError(
            "the tokenizer must be BPE or unigram with byte fallback and plain pieces within words"
        )

    ids = {
        piece_text: piece_id
        for piece_id, piece_text in enumerate(piece_texts)
        if piece_text
    }
    unk_id = next(
        piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.UNKNOWN
    )
    byte_ids = {
        int(p.piece[1:-1], 16): piece_id
        for piece_id, p in enumerate(model.pieces)
        if p.type == piece_types.BYTE
    }
    surfaces = [piece_text.encode() for piece_text in piece_texts]
    surfaces[unk_id] = trainer_spec.unk_surface.encode()
    for byte, piece_id in byte_ids.items():
        surfaces[piece_id] = bytes([byte])
    scores = np.array([piece.score for piece in model.pieces])
    scores[unk_id] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY

    prefixes = sorted(
        {
            piece_text[:end]
            for piece_text in ids
            for end in range(1, len(piece_text) + 1)
        }
    )
    nodes = {prefix: node for node, prefix in enumerate(["", *prefixes])}
    needs_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        spellings=piece_texts,
        ids=ids,
        scores=scores,
        is_bpe=trainer_spec.model_type == TrainerSpec.BPE,
        unknown=unk_id,
        byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
        surfaces=pa.array(surfaces, pa.binary()),
        adds_prefix=normalizer_spec.add_dummy_prefix,
        normalizer=(
            SentencePieceProcessor(model_proto=serialized) if needs_normalizer else None
        ),
        trie_edges=pd.Index(
            [
                (nodes[prefix[:-1]] << _CODE_BITS) + ord(prefix[-1])
                for prefix in prefixes
            ]
        ),
        trie_pieces=np.array(
            [*(ids.get(prefix, unk_id) for prefix in prefixes), unk_id], np.int32
        ),
        lengths=np.array([max(len(piece_text), 1) for piece_text in piece_texts]),
    )
