"""Suffix array, Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for a set of short strings.

The arrays are built column by column, following Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for
next-generation sequencing datasets" (2012). Suffixes are never compared directly. Each iteration prepends one symbol
to every string and updates the three arrays in a single sequential merge.
"""

from typing import NamedTuple

import numpy as np


class CollectionIndex(NamedTuple):
    """Index with one entry per suffix, in sorted order. Empty suffixes come first; ties are broken by string index."""

    string: np.ndarray
    offset: np.ndarray
    preceding: np.ndarray
    common_prefix: np.ndarray


def _merge_arrays(
    old: np.ndarray, is_old: np.ndarray, new_positions: np.ndarray, new: np.ndarray
) -> np.ndarray:
    merged = np.zeros(len(is_old), old.dtype)
    merged[is_old] = old
    merged[new_positions] = new
    return merged


def _compute_neighbour_lcps(
    bwt: np.ndarray, lcp: np.ndarray, symbol_order: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP of each new suffix with its predecessor and with its successor.

    Those neighbours extend the nearest rows with the same BWT symbol, so the LCP is one, for that symbol, plus the
    minimum LCP over the rows in between.
    """
    rows = symbol_order[ranks]
    prev_rows = symbol_order[ranks - 1]
    next_rows = symbol_order.take(ranks + 1, mode="clip")
    symbols = bwt[rows]
    has_prev = (prev_rows < rows) & (bwt[prev_rows] == symbols)
    has_next = (next_rows > rows) & (bwt[next_rows] == symbols)
    bounds = (
        np.stack(
            [
                np.where(has_prev, prev_rows, rows),
                rows,
                np.where(has_next, next_rows, rows),
            ],
            axis=1,
        )
        + 1
    )
    min_lcp = np.minimum.reduceat(np.append(lcp, lcp[:1]), bounds.ravel())
    return (min_lcp[0::3] + 1) * has_prev, (min_lcp[1::3] + 1) * has_next


def build_index(strings: np.ndarray, lengths: np.ndarray) -> CollectionIndex:
    """Index the rows of a byte matrix, each up to its length. Strings must be non-empty and sorted longest first.

    Each string is added in the iteration for its last column, so all finish together and no byte value is reserved as
    a terminator. ``preceding`` holds the BWT and is undefined for suffixes at offset 0.
    """
    stride = int(lengths[0]) + 1
    suffixes = np.empty(0, np.int32)
    bwt = np.empty(0, np.uint8)
    lcp = np.empty(0, np.min_scalar_type(stride))
    is_newest = np.empty(0, bool)
    n_active = 0
    for column in range(stride - 1, -1, -1):
        # Last-to-first (LF) mapping: a row's rank among the sorted symbols is the rank of the suffix that extends it.
        symbol_order = np.argsort(bwt, kind="stable")
        ranks = np.flatnonzero(is_newest.take(symbol_order))
        prev_lcp, next_lcp = _compute_neighbour_lcps(bwt, lcp, symbol_order, ranks)

        new_string_ids = np.arange(n_active, np.count_nonzero(lengths >= column))
        n_active += len(new_string_ids)
        new_positions = np.concatenate([new_string_ids, n_active + ranks])
        new_suffixes = np.concatenate(
            [new_string_ids * stride + column, suffixes[symbol_order[ranks]] - 1]
        )
        is_newest = np.zeros(len(suffixes) + len(new_positions), bool)
        is_newest[new_positions] = True
        is_old = ~is_newest

        suffixes = _merge_arrays(suffixes, is_old, new_positions, new_suffixes)
        bwt = _merge_arrays(
            bwt, is_old, new_positions, strings[new_suffixes // stride, column - 1]
        )
        extended_positions = new_positions[len(new_string_ids) :]
        lcp = _merge_arrays(lcp, is_old, extended_positions, prev_lcp)
        has_next_row = extended_positions + 1 < len(suffixes)
        lcp[extended_positions[has_next_row] + 1] = next_lcp[has_next_row]
    return CollectionIndex(*np.divmod(suffixes, stride), bwt, lcp)
