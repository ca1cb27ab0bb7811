"""Bitmask-based leaf lookup for small trees, without traversal (QuickScorer; Lucchese et al., 2015).

Going right at a split eliminates the leaves of its left subtree, and a row's exit leaf is the leftmost leaf that no
split eliminates. The leaves a feature eliminates depend only on the rank of its value among the thresholds, so they
are precomputed as bitmasks with one bit per leaf. One lookup per feature then covers many trees.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

MAX_LEAVES = 128

# Total mask size for one block of rows, small enough to fit in the CPU cache.
_BLOCK_BYTES = 131_072

_LOW_BIT_MASKS = np.array([2**n_bits - 1 for n_bits in range(65)], np.uint64)


def _iter_leaf_offsets(
    levels: Sequence[np.ndarray], is_leaf: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each level's nodes with their tree indices, first-leaf offsets and left-subtree leaf counts."""
    left_counts, n_leaves = [], np.empty(0, np.intp)
    for level in reversed(levels):
        n_left = np.zeros(len(level), np.intp)
        n_right = np.ones(len(level), np.intp)
        n_left[~is_leaf[level]], n_right[~is_leaf[level]] = (
            n_leaves[::2],
            n_leaves[1::2],
        )
        left_counts.append(n_left)
        n_leaves = n_left + n_right
    tree = np.arange(len(n_leaves))
    offset = np.zeros(len(n_leaves), np.intp)
    for level, n_left in zip(levels, reversed(left_counts), strict=True):
        yield level, tree, offset, n_left
        is_split = ~is_leaf[level]
        tree = tree[is_split].repeat(2)
        offset = np.column_stack([offset, offset + n_left])[is_split].ravel()


class LeafMasks:
    """Bitmask lookup tables for trees with at most ``MAX_LEAVES`` leaves each, whose nodes are listed in ``levels``.

    ``is_leaf``, ``feature`` and ``threshold`` have one element per node. ``bin_edges`` maps each feature to its sorted
    thresholds.
    """

    def __init__(
        self,
        levels: Sequence[np.ndarray],
        is_leaf: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        bin_edges: Mapping[int, np.ndarray],
    ):
        node, tree, offset, n_left = map(
            np.concatenate, zip(*_iter_leaf_offsets(levels, is_leaf), strict=True)
        )
        node_is_leaf = is_leaf[node]
        n_trees = len(levels[0])
        n_leaves = int(offset.max()) + 1
        self.leaves = np.zeros((n_trees, n_leaves), np.intp)
        self.leaves[tree[node_is_leaf], offset[node_is_leaf]] = node[node_is_leaf]

        word_starts = np.arange(0, n_leaves, 64)
        self.blank = np.zeros(
            (1, len(word_starts), n_trees),
            np.min_scalar_type(2 ** min(n_leaves, 64) - 1),
        )
        low, high = (
            _LOW_BIT_MASKS[(limit[:, None] - word_starts).clip(0, 64)]
            for limit in (offset, offset + n_left)
        )
        left_masks = (high ^ low).astype(self.blank.dtype)
        self.tables = {}
        for feat in np.unique(feature[node[~node_is_leaf]]):
            splits = np.flatnonzero(~node_is_leaf & (feature[node] == feat))
            ranks, inverse = np.unique(
                np.searchsorted(bin_edges[feat], threshold[node[splits]]),
                return_inverse=True,
            )
            table = self.blank.repeat(len(ranks) + 1, axis=0)
            np.bitwise_or.at(
                table.swapaxes(1, 2), (inverse + 1, tree[splits]), left_masks[splits]
            )
            rank_to_index = np.searchsorted(
                ranks, np.arange(len(bin_edges[feat]) + 1)
            ).astype(np.int32)
            self.tables[feat] = rank_to_index, np.bitwise_or.accumulate(table)

    def reached(
        self, ranks: Mapping[int, np.ndarray], n_rows: int
    ) -> Iterator[np.ndarray]:
        """Return each row's exit leaf, one array per tree.

        ``ranks`` holds, per feature and row, the number of ``bin_edges`` below the row's value.
        """
        lookups = [
            (table, rank_to_index.take(ranks[feat]))
            for feat, (rank_to_index, table) in self.tables.items()
        ]
        leaf_offsets = np.empty((len(self.leaves), n_rows), np.uint8)
        block_size = _BLOCK_BYTES // self.blank.nbytes
        for start in range(0, n_rows, block_size):
            block = slice(start, min(start + block_size, n_rows))
            eliminated = self.blank.repeat(block.stop - start, axis=0)
            for table, indices in lookups:
                eliminated |= table.take(indices[block], axis=0)
            offset, *high_word_counts = np.bitwise_count(
                eliminated & ~(eliminated + 1)
            ).swapaxes(0, 1)
            for n_words, n_trailing_ones in enumerate(high_word_counts, start=1):
                offset = offset + n_trailing_ones * (offset == 64 * n_words)
            leaf_offsets[:, block] = offset.T
        return map(np.take, self.leaves, leaf_offsets)
