"""Shingle sets and their PartEnum signatures, based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins".

Sets are grouped into bands by size, and each pair is matched in the band of its smaller set. Within a band, the number
of shingles in which similar sets can differ is bounded. The shingle domain is partitioned into more than half that
many *parts* of three *cells* each. By the pigeonhole principle, some part contains at most one difference, so the two
sets agree on two of its cells. Each pair of cells in a part yields one signature: a hash of the set's shingles in
those cells.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerwatch.llm.text import (
    WordBatch,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
    mix64,
    rolling_hashes,
)

_CELLS = 3

# Half a part per difference would be enough. The extra parts allow a set to skip its most frequent signatures.
_PARTS_PER_DIFFERENCE = 0.6
_SPARE_PARTS = 2


@dataclass(frozen=True)
class ShingleSets:
    """The concatenated shingle sets of a batch of texts, each stored as 64-bit hashes in ascending order."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
        """Build the distinct shingles of ``width`` lowercased words. Shorter texts yield one, or none without words."""
        words = WordBatch.of(texts, lower_case=True)
        n_words = words.counts()
        padded = np.zeros(len(words.codes) + words.n_texts * width, np.uint64)
        padded[np.arange(len(words.codes)) + words.rows * np.int64(width)] = (
            words.hashes()
        )
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        shingles = rolling_hashes(padded, width)[
            np.repeat(sizes_to_offsets(n_words + width)[:-1], n_shingles)
            + concat_ranges(n_shingles)
        ]
        for start, end in pairwise(sizes_to_offsets(n_shingles).tolist()):
            shingles[start:end].sort()
        rows = np.repeat(np.arange(words.n_texts), n_shingles)
        is_first = is_run_start(rows, shingles)
        return cls(
            shingles[is_first], np.bincount(rows[is_first], minlength=words.n_texts)
        )


def _compute_band_limits(threshold: Fraction, max_size: int) -> np.ndarray:
    """Return the maximum set size of each band. Similar sets are always in the same band or in adjacent bands."""
    limits = [0]
    while limits[-1] < max_size:
        limits.append(int((limits[-1] + 1) / threshold))
    return np.array(limits)


@dataclass(frozen=True)
class Signatures:
    """The concatenated signatures of the sets indexed by ``rows``, for one band per set."""

    rows: np.ndarray
    n_parts: np.ndarray
    max_differences: np.ndarray
    values: np.ndarray

    @classmethod
    def in_both_bands(cls, sets: ShingleSets, threshold: Fraction) -> list[Signatures]:
        """Compute signatures for each set's own band, and for the band below if it could contain a similar set."""
        num = threshold.numerator
        denom = threshold.denominator
        limits = _compute_band_limits(threshold, sets.sizes.max(initial=1))
        own_bands = np.searchsorted(limits, sets.sizes)
        lower_bands = np.maximum(own_bands - 1, 0)
        results = []
        for bands, max_match_size in (
            (own_bands, sets.sizes * denom // num),
            (lower_bands, limits[lower_bands]),
        ):
            is_eligible = (bands > 0) & (max_match_size * denom >= sets.sizes * num)
            band_differences = limits[bands] * (denom - num) // num
            n_parts = (
                np.ceil(_PARTS_PER_DIFFERENCE * band_differences[is_eligible]).astype(
                    np.int64
                )
                + _SPARE_PARTS
            )
            max_differences = (
                (sets.sizes + max_match_size) * (denom - num) // (denom + num)
            )
            eligible_sets = ShingleSets(
                sets.shingles[np.repeat(is_eligible, sets.sizes)],
                sets.sizes[is_eligible],
            )
            values = cls._enumerate(eligible_sets, bands[is_eligible], n_parts * _CELLS)
            results.append(
                cls(
                    np.flatnonzero(is_eligible),
                    n_parts,
                    max_differences[is_eligible],
                    values,
                )
            )
        return results

    @staticmethod
    def _enumerate(
        sets: ShingleSets, bands: np.ndarray, n_cells: np.ndarray
    ) -> np.ndarray:
        cell_offsets = sizes_to_offsets(n_cells)
        cells = (
            (sets.shingles >> 33).view(np.int64) * np.repeat(n_cells, sets.sizes)
        ) >> 31
        sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(sums, cells + np.repeat(cell_offsets[:-1], sets.sizes), sets.shingles)
        leave_one_out_sums = (
            np.repeat(sum(sums[cell::_CELLS] for cell in range(_CELLS)), _CELLS) - sums
        )
        cell_ids = np.repeat(bands << 32, n_cells) + concat_ranges(n_cells)
        return mix64(leave_one_out_sums + cell_ids.view(np.uint64))

    @property
    def row_of_each(self) -> np.ndarray:
        """Row index of the set that each signature belongs to."""
        return np.repeat(self.rows, self.n_parts * _CELLS)

    def worth_joining(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the indices of the signatures to join on, given how many sets in the corpus have each one.

        No similar pair is missed. A signature unique to one set implies a difference from every other set, and a set
        with too many differences cannot match. Similar sets share at least some known number k of signatures, so each
        can drop its k - 1 most frequent ones (prefix filtering). These come from empty cells and boilerplate, and
        would pair up unrelated sets.
        """
        is_shared = frequencies > 1
        shared_per_part = sum(
            is_shared[cell::_CELLS].astype(np.int8) for cell in range(_CELLS)
        )
        min_differences = (shared_per_part < _CELLS).astype(np.int8) + (
            shared_per_part == 0
        )
        part_to_set = np.repeat(np.arange(len(self.rows)), self.n_parts)
        is_candidate = (
            np.bincount(part_to_set, min_differences, len(self.rows))
            <= self.max_differences
        )

        indices = np.flatnonzero(
            is_shared & np.repeat(is_candidate, self.n_parts * _CELLS)
        )
        set_idx = part_to_set[indices // _CELLS]
        most_frequent_first = indices[
            np.lexsort((self.values[indices], -frequencies[indices], set_idx))
        ]
        # The first difference in a part changes two of its three signatures, and a second can change the third.
        min_overlap = (
            _CELLS * self.n_parts
            - self.max_differences
            - np.minimum(self.max_differences, self.n_parts)
        )
        return most_frequent_first[
            concat_ranges(np.bincount(set_idx)) >= min_overlap[set_idx] - 1
        ]


def _compute_partition_depth(differences: np.ndarray) -> np.ndarray:
    """Return how many times to halve the domain to get more parts than ``differences``, with 25% headroom."""
    return np.frexp(differences + differences // 4)[1].astype(np.int64)


@dataclass(frozen=True)
class DenseClusterSignatures:
    """A second partitioning scheme for dense clusters of sets that overlap below the threshold, such as form letters.

    A similar pair differs in at most ``(1 - t) / (1 + t)`` of the sum of its sizes, so each set contributes its own
    difference budget. Shingles unique to a set are trimmed and deducted from its budget; the remainder is the set's
    *slack*. The trimmed sets differ in at most twice the larger slack, which is small in a dense cluster, so a few
    large parts are enough.

    A set indexes (``is_hosted``) ``2 * slack + 1`` parts, or none if its slack is negative. It probes every partition
    level that a similar set with more slack could index. Each similar pair shares a signature that one of them indexes.
    """

    rows: np.ndarray
    values: np.ndarray
    is_hosted: np.ndarray

    @classmethod
    def of(
        cls,
        trimmed: ShingleSets,
        original_sizes: np.ndarray,
        cluster_ids: np.ndarray,
        threshold: Fraction,
    ) -> DenseClusterSignatures:
        """Compute signatures for sets trimmed from ``original_sizes``. Sets with different ``cluster_ids`` share none."""
        num = threshold.numerator
        denom = threshold.denominator
        slack = original_sizes * (denom - num) - (original_sizes - trimmed.sizes) * (
            denom + num
        )
        differences = 2 * np.abs(slack) // (denom + num)
        min_level = _compute_partition_depth(differences)
        max_level = _compute_partition_depth(
            2 * (original_sizes * denom // num) * (denom - num) // (denom + num)
        )

        results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
        for level in range(max_level.max(initial=-1) + 1):
            is_eligible = (min_level <= level) & (level <= max_level)
            n_parts = 1 << level
            rows = np.flatnonzero(is_eligible)
            shingles = trimmed.shingles[np.repeat(is_eligible, trimmed.sizes)]
            parts = ((shingles >> 33).view(np.int64) * n_parts) >> 31
            parts += np.repeat(np.arange(len(rows)) * n_parts, trimmed.sizes[rows])
            part_seeds = mix64(cluster_ids[rows].view(np.uint64))[:, None] + np.arange(
                n_parts, 2 * n_parts, dtype=np.uint64
            )
            sums = mix64(part_seeds.ravel())
            np.add.at(sums, parts, shingles)

            part_sizes = np.bincount(parts, minlength=len(sums)).reshape(-1, n_parts)
            rank = np.argsort(np.argsort(-part_sizes, axis=1, kind="stable"), axis=1)
            n_indexed = np.where(
                (min_level == level) & (slack >= 0), differences + 1, 0
            )[rows]
            results.append(
                (
                    np.repeat(rows, n_parts),
                    mix64(sums),
                    (rank < n_indexed[:, None]).ravel(),
                )
            )
        return cls(*map(np.concatenate, zip(*results, strict=True)))
