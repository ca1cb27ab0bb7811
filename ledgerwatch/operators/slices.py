"""Range partitioning of skewed keys into slices for window functions.

Spark processes each window partition in a single task, and adaptive query execution cannot split it. Windows in this
package are therefore partitioned by key *and slice*. A non-skewed key has a single slice with ID 0. A skewed key is
split at sampled boundaries. The boundaries only affect how work is distributed, never the query results.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ledgerwatch.session import get_task_count

SLICE_COLUMN = "_slice"

MIN_ROWS_SETTING = "spark.ledgerwatch.minSliceRows"
DEFAULT_MIN_ROWS = 20_000

_SLICES_PER_TASK = 8
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"


def rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    """Return the target slice size for a table of ``n_rows``. Keys with more rows than this are split."""
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    return max(
        min_rows, n_rows // min(_SLICES_PER_TASK * get_task_count(spark), _MAX_SLICES)
    )


def drop_consecutive_duplicates(
    df: DataFrame, id_col: str, window: WindowSpec
) -> DataFrame:
    """Drop each row whose ``id_col`` equals that of the previous row in ``window``."""
    flagged = df.withColumn("_is_copy", lag(id_col).over(window) == col(id_col))
    return flagged.filter("_is_copy IS NOT TRUE").drop("_is_copy")


@dataclass(frozen=True)
class SliceBoundaries:
    """The slice boundaries for a table's skewed keys, in ascending order of key hash and sort position."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_rows: int
    cut_hashes: tuple[int, ...] = ()
    cuts_json: str = "[]"
    cut_type: StructType | None = None
    has_mass_copies: bool = False

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> SliceBoundaries:
        """Choose slice boundaries by sampling ``df``, which should be cheap to scan.

        The target slice size is one eighth of the average rows per task. Regardless of table size, there are at most
        32,768 boundaries, with 32 sampled rows per boundary.
        """
        n_rows = df.count()
        slice_size = rows_per_slice(df.sparkSession, n_rows)
        if n_rows <= slice_size:
            return cls(tuple(keys), tuple(order_cols), n_rows)

        stride = min(_SAMPLES_PER_SLICE, slice_size)
        positions = df.selectExpr(f"{_key_hash(keys)} AS _key", *order_cols)
        sample = positions.sample(stride / slice_size, seed=0).toArrow()
        sample = sample.sort_by(
            [(name, "ascending") for name in sample.column_names],
            null_placement="at_start",
        )
        hashes = sample["_key"].to_numpy()
        rank_in_key = np.arange(1, len(hashes) + 1) - np.searchsorted(hashes, hashes)
        boundaries = sample.filter(rank_in_key % stride == 0).to_pylist()
        return cls(
            tuple(keys),
            tuple(order_cols),
            n_rows,
            cut_hashes=tuple(boundary["_key"] for boundary in boundaries),
            cuts_json=json.dumps(boundaries, default=lambda ts: ts.isoformat()),
            cut_type=positions.schema,
            has_mass_copies=any(
                lower == upper for lower, upper in pairwise(boundaries)
            ),
        )

    @property
    def has_cuts(self) -> bool:
        """Whether any key is split into multiple slices."""
        return bool(self.cut_hashes)

    def key_is_cut(self) -> Column:
        """Return a predicate matching rows whose key is split into multiple slices."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in sorted(set(self.cut_hashes)))
        return expr(f"{_key_hash(self.keys)} IN ({hashes})" if hashes else "false")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice ID to a DataFrame that may contain duplicates.

        Duplicates sort next to each other, so ``drop_consecutive_duplicates`` removes them without an extra shuffle.
        They cannot be split across slices, so if any row has enough duplicates to fill a slice, the whole DataFrame is
        deduplicated first.
        """
        return (df.distinct() if self.has_mass_copies else df).withColumn(
            SLICE_COLUMN, self.number()
        )

    def _cuts(self) -> Column:
        return sort_array(from_json(lit(self.cuts_json), ArrayType(self.cut_type)))

    def _position(self, values: Sequence[str | Column]) -> Column:
        return struct(expr(_key_hash(self.keys)), *values).cast(
            self.cut_type.simpleString()
        )

    def holds(self, slice_id: int) -> Column:
        """Return a predicate matching rows in the given slice.

        Only the slice's two boundaries are compared, which avoids the binary search in ``number()``.
        """
        if not slice_id or not self.has_cuts:
            return ~self.key_is_cut() & lit(slice_id == 0)
        boundaries = self._cuts()
        position = self._position(self.order)
        meets_lower_bound = (
            get(boundaries, slice_id - 2) <= position if slice_id > 1 else lit(True)
        )
        return (
            self.key_is_cut()
            & meets_lower_bound.eqNullSafe(True)
            & ~(get(boundaries, slice_id - 1) <= position).eqNullSafe(True)
        )

    def number(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the row's slice ID, optionally substituting ``overrides`` for some of its sort columns.

        Slice IDs are non-decreasing in each key's sort order.
        """
        if not self.has_cuts:
            return lit(0)
        boundaries = self._cuts()
        position = self._position(
            [(overrides or {}).get(name, name) for name in self.order]
        )
        search_steps = lit(
            [1 << bit for bit in reversed(range(len(self.cut_hashes).bit_length()))]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return when(
                    try_element_at(boundaries, index + step) <= target, index + step
                ).otherwise(index)

            return aggregate(search_steps, lit(0), advance)

        # Wrap the position in a single-element array so it is evaluated once rather than at every search step.
        return when(
            self.key_is_cut(), transform(array(position), binary_search)[0] + 1
        ).otherwise(0)

    def spread(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each key's row across its slices, so it can be joined without reshuffling the sliced rows."""
        slice_ranges: dict[str, list[int]] = {}
        for slice_id, key_hash in enumerate(self.cut_hashes, start=1):
            slice_ranges.setdefault(str(key_hash), [slice_id, slice_id])[1] = (
                slice_id + 1
            )
        ranges_by_hash = from_json(
            lit(json.dumps(slice_ranges)), "map<string, array<int>>"
        )
        slice_range = ranges_by_hash[expr(f"STRING({_key_hash(self.keys)})")]
        slice_ids = when(
            self.key_is_cut(), sequence(slice_range[0], slice_range[1])
        ).otherwise(array(lit(0)))
        return lookup_df.withColumn(SLICE_COLUMN, explode(slice_ids))
