"""A count-weighted ordered decision diagram over filter failure bitmasks, reordered by swapping adjacent levels.

Each level tests one filter. A node represents the documents on a path to it and stores their summed counts. Identical
subdiagrams are shared, including the empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import add

Counts = tuple[int, ...]


@dataclass(slots=True, eq=False)
class _Node:
    counts: Counts
    passed: _Node | None = None
    failed: _Node | None = None


_LevelNodes = dict[tuple[_Node, _Node], _Node]


def adjacent_swap_permutations(n: int) -> Iterator[list[int]]:
    """Yield all permutations of ``range(n)``, each one adjacent swap from the last (Steinhaus-Johnson-Trotter)."""
    if n == 0:
        yield []
        return
    for i, sub_permutation in enumerate(adjacent_swap_permutations(n - 1)):
        for position in range(n) if i % 2 else reversed(range(n)):
            yield [*sub_permutation[:position], n - 1, *sub_permutation[position:]]


class DecisionDiagram:
    """Decision diagram built from counts per bitmask. Bit ``i`` of a mask is set if its documents fail filter ``i``."""

    def __init__(self, counts_by_mask: Mapping[int, Counts], n_filters: int):
        self.order = list(range(n_filters))
        self._levels: list[_LevelNodes] = [{} for _ in self.order]
        self._nothing = _Node((0,) * len(next(iter(counts_by_mask.values()))))
        self._nothing.passed = self._nothing.failed = self._nothing

        terminals = {counts: _Node(counts) for counts in counts_by_mask.values()}
        nodes_by_mask = {
            mask: terminals[counts] for mask, counts in counts_by_mask.items()
        }
        for level in reversed(self.order):
            bit = 1 << level
            nodes_by_mask = {
                mask: self._node(
                    level,
                    nodes_by_mask.get(mask, self._nothing),
                    nodes_by_mask.get(mask | bit, self._nothing),
                )
                for mask in {child_mask & ~bit for child_mask in nodes_by_mask}
            }
        self._root = nodes_by_mask[0]

    def _node(self, level: int, passed: _Node, failed: _Node) -> _Node:
        if passed is failed is self._nothing:
            return self._nothing
        nodes = self._levels[level]
        if (passed, failed) not in nodes:
            nodes[passed, failed] = _Node(
                tuple(map(add, passed.counts, failed.counts)), passed, failed
            )
        return nodes[passed, failed]

    @property
    def n_nodes(self) -> int:
        """The number of decision nodes under the current filter order."""
        return sum(map(len, self._levels))

    def swap(self, level: int) -> None:
        """Swap a level with the next, in place. The upper nodes keep their counts, so no other level changes."""
        upper_nodes, self._levels[level + 1] = self._levels[level].values(), {}
        for node in upper_nodes:
            passed, failed = node.passed, node.failed
            node.passed = self._node(level + 1, passed.passed, failed.passed)
            node.failed = self._node(level + 1, passed.failed, failed.failed)
        self._levels[level] = {(node.passed, node.failed): node for node in upper_nodes}
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def reorder(self, order: Sequence[int]) -> None:
        """Move the given filters to the top levels, in the given order, using the minimum number of swaps."""
        for target_level, filter_id in enumerate(order):
            for level in reversed(range(target_level, self.order.index(filter_id))):
                self.swap(level)

    def all_pass_path(self) -> list[tuple[Counts, Counts]]:
        """Return, per level, the counts of documents that pass every filter so far and of those that first fail there."""
        steps, node = [], self._root
        for _ in self.order:
            steps.append((node.passed.counts, node.failed.counts))
            node = node.passed
        return steps
