"""Storage schema for decision trees, and vectorized evaluation on a batch of rows within a task."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.ml.leaf_masks import MAX_LEAVES, LeafMasks

# One row per tree, with one array element per node and the root first. Leaves have feature -1. Values that are missing
# or at most the threshold go left. ``value`` holds a fixed number of values per node, which are added to the model's
# outputs starting at index ``output``.
TREE_SCHEMA = """
    tree_id bigint, output int, feature array<int>, threshold array<double>, left array<int>, right array<int>,
    cover array<double>, gain array<double>, value array<double>"""

_NODE_TYPES = {
    "feature": np.int32,
    "threshold": np.float64,
    "left": np.int32,
    "right": np.int32,
    "cover": np.float64,
    "gain": np.float64,
    "value": np.float64,
}

# Number of (row, tree) pairs traversed at once, small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 32_768

# Number of traversal steps after which rows that have reached a leaf are removed from the active set.
_TRAVERSAL_STEPS_PER_PASS = 4

_TREES_PER_GROUP = 64


def build_tree_columns(
    chunks: Sequence[Mapping[str, np.ndarray]], first_id: int
) -> dict[str, pa.Array]:
    """Build the ``TREE_SCHEMA`` columns from chunks of flat node arrays with per-tree ``size`` and ``output``."""
    flat = {
        name: np.concatenate([chunk[name] for chunk in chunks])
        for name in ("size", "output", *_NODE_TYPES)
    }
    columns = {
        "tree_id": pa.array(first_id + np.arange(len(flat["size"]))),
        "output": pa.array(flat["output"].astype(np.int32)),
    }
    for name, dtype in _NODE_TYPES.items():
        values_per_node = flat[name].size // len(flat["feature"])
        columns[name] = values_to_list_array(
            flat[name].ravel().astype(dtype), flat["size"] * values_per_node
        )
    return columns


class TreeSubset(NamedTuple):
    """The trees in ``ids``, pruned at ``max_depth`` and at nodes whose cover is less than ``min_cover``."""

    ids: range = range(-(2**63), 2**63 - 1)
    max_depth: int | None = None
    min_cover: float = 0


class TreeBatch:
    """A batch of one model's trees, with all nodes in flat arrays. A leaf's child pointers refer to the leaf itself."""

    def __init__(self, trees: pa.Table):
        nodes = {
            name: trees[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            for name in _NODE_TYPES
        }
        sizes = trees["feature"].combine_chunks().value_lengths().to_numpy()
        self.ids = trees["tree_id"].to_numpy()
        self.roots = np.cumsum(sizes) - sizes
        self.sizes = sizes
        self.output = np.repeat(trees["output"].to_numpy(), sizes)
        self.is_leaf = nodes["feature"] < 0
        self.feature = np.maximum(nodes["feature"], 0).astype(np.intp)
        self.threshold = nodes["threshold"]
        self.cover = nodes["cover"]
        self.value = nodes["value"].reshape(len(self.feature), -1)

        children = (
            np.column_stack([nodes["left"], nodes["right"]])
            + np.repeat(self.roots, sizes)[:, None]
        )
        self.children = np.where(
            self.is_leaf[:, None], np.arange(len(children))[:, None], children
        )
        self.depth = np.zeros(len(children), dtype=np.int32)
        for depth, level in enumerate(self.levels(self.roots)):
            self.depth[level] = depth
        self._masks: dict[bytes, LeafMasks] = {}
        self._ends: dict[TreeSubset, dict[int, np.ndarray]] = {}

    def levels(self, roots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the nodes of each level, breadth-first from ``roots``. Siblings are adjacent, left child first."""
        level = roots
        while len(level):
            yield level
            level = self.children[level[~self.is_leaf[level]]].ravel()

    @cached_property
    def _cuts(self) -> dict[int, np.ndarray]:
        is_split = ~self.is_leaf
        features = self.feature[is_split]
        thresholds = self.threshold[is_split]
        return {
            feature: np.unique(thresholds[features == feature])
            for feature in np.unique(features)
        }

    def _masks_of(self, trees: np.ndarray) -> LeafMasks:
        if (key := trees.tobytes()) not in self._masks:
            levels = list(self.levels(self.roots[trees]))
            self._masks[key] = LeafMasks(
                levels, self.is_leaf, self.feature, self.threshold, self._cuts
            )
        return self._masks[key]

    def _walked(self, columns: np.ndarray, trees: np.ndarray) -> Iterator[np.ndarray]:
        n_rows = columns.shape[1]
        trees_per_block = max(_TRAVERSAL_BATCH_SIZE // n_rows, 1)
        for start in range(0, len(trees), trees_per_block):
            roots = self.roots[trees[start : start + trees_per_block]]
            node = roots.repeat(n_rows)
            row = np.tile(np.arange(n_rows), len(roots))
            leaves = np.empty(len(node), np.intp)
            result_index = np.arange(len(node))
            while len(node):
                for _ in range(_TRAVERSAL_STEPS_PER_PASS):
                    goes_right = columns.take(
                        self.feature.take(node) * n_rows + row
                    ) > self.threshold.take(node)
                    node = self.children.take(2 * node + goes_right)
                leaves[result_index] = node
                active = np.flatnonzero(~self.is_leaf.take(node))
                node = node.take(active)
                row = row.take(active)
                result_index = result_index.take(active)
            yield from leaves.reshape(-1, n_rows)

    def _leaves(self, rows: np.ndarray, trees: np.ndarray) -> Iterator[np.ndarray]:
        """Return each row's leaf, one array per tree. Small trees use bitmask lookup and large trees are traversed."""
        columns = np.ascontiguousarray(rows.T)
        ranks = {
            feat: np.searchsorted(edges, np.fmax(columns[feat], -np.inf))
            for feat, edges in self._cuts.items()
        }
        is_small = self.sizes[trees] < 2 * MAX_LEAVES
        small_trees = trees[is_small]
        groups = (
            small_trees[i : i + _TREES_PER_GROUP]
            for i in range(0, len(small_trees), _TREES_PER_GROUP)
        )
        lookup_leaves = (
            leaf
            for group in groups
            for leaf in self._masks_of(group).reached(ranks, len(rows))
        )
        traversal_leaves = self._walked(columns, trees[~is_small])
        return (
            next(lookup_leaves if has_masks else traversal_leaves)
            for has_masks in is_small
        )

    def _ends_of(self, subset: TreeSubset, trees: np.ndarray) -> dict[int, np.ndarray]:
        """For each of ``trees`` that ``subset`` prunes, map every node to the node where its path now terminates."""
        if subset not in self._ends:
            terminal = np.arange(len(self.depth), dtype=np.int32)
            is_cutoff = np.zeros(len(self.depth), bool)
            if subset.max_depth is not None:
                is_cutoff |= self.depth >= subset.max_depth
            if subset.min_cover:
                is_cutoff |= self.cover < subset.min_cover
            is_cutoff &= ~self.is_leaf
            pruned_trees = trees[np.logical_or.reduceat(is_cutoff, self.roots)[trees]]
            for level in self.levels(self.roots[pruned_trees]):
                pruned_nodes = level[is_cutoff[level] | (terminal[level] != level)]
                terminal[self.children[pruned_nodes]] = terminal[pruned_nodes, None]
            self._ends[subset] = {
                tree: terminal[self.roots[tree] :][: self.sizes[tree]].copy()
                for tree in pruned_trees
            }
        return self._ends[subset]

    def sums_of_parts(
        self, rows: np.ndarray, n_outputs: int, subsets: Sequence[TreeSubset]
    ) -> np.ndarray:
        """Return each subset's ``sum_of_leaves``, stacked column-wise. Shared trees are evaluated once per row."""
        membership = np.array(
            [
                (self.ids >= subset.ids.start) & (self.ids < subset.ids.stop)
                for subset in subsets
            ]
        )
        terminals = [
            self._ends_of(subset, np.flatnonzero(mask))
            for subset, mask in zip(subsets, membership, strict=True)
        ]
        trees = np.flatnonzero(membership.any(axis=0))
        values_per_node = self.value.shape[1]
        sums = np.zeros((len(subsets), len(rows), n_outputs))
        # Accumulate one tree at a time so that a row's result does not depend on the other rows in its batch.
        for tree, leaf in zip(trees, self._leaves(rows, trees), strict=True):
            root = self.roots[tree]
            output_slice = slice(self.output[root], self.output[root] + values_per_node)
            for subset_index in np.flatnonzero(membership[:, tree]):
                node = (
                    terminals[subset_index][tree].take(leaf - root)
                    if tree in terminals[subset_index]
                    else leaf
                )
                sums[subset_index, :, output_slice] += self.value.take(node, axis=0)
        return np.hstack(sums)

    def sum_of_leaves(
        self, rows: np.ndarray, n_outputs: int, subset: TreeSubset = TreeSubset()
    ) -> np.ndarray:
        """Return the leaf values summed over the trees in ``subset``, for each row and output."""
        return self.sums_of_parts(rows, n_outputs, [subset])
