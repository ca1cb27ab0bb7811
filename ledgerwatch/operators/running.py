"""Running sums, minima and maxima per key, with exact results even for skewed keys.

Each slice is aggregated with a window function. Contributions from the key's other slices come from a table with one
row per slice, which is small enough to broadcast because the number of slice boundaries is capped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    row_number,
    struct,
)

from ledgerwatch.operators.slices import (
    SLICE_COLUMN,
    SliceBoundaries,
    drop_consecutive_duplicates,
)
from ledgerwatch.sources.scratch import materialize

MAX_SORTED_ROWS = 1_000_000


class Reach(Enum):
    """The window frame of an aggregate within a key, relative to the current row."""

    BEFORE = "before"
    THROUGH = "through"
    AFTER = "after"
    WHOLE = "whole"


@dataclass(frozen=True)
class RunningAggregate:
    """The sum, minimum or maximum of a SQL expression. Nulls are ignored, and an empty frame yields null."""

    function: Literal["sum", "min", "max"]
    value: str
    reach: Reach = Reach.THROUGH

    def aggregate(self, partial_col: str | None = None) -> Column:
        """Aggregate the expression, or the partial results in ``partial_col`` if given."""
        return expr(f"{self.function}({partial_col or self.value})")

    def combine(self, local_col: str, carry_col: str) -> Column:
        """Merge the slice-local result with the carry total from the key's other slices."""
        if self.reach is Reach.WHOLE:
            return coalesce(carry_col, local_col)
        if self.function != "sum":
            return (greatest if self.function == "max" else least)(local_col, carry_col)
        return expr(f"coalesce({local_col} + {carry_col}, {local_col}, {carry_col})")


def _window_spec(
    partition_cols: Sequence[str | Column], order_cols: Sequence[str], frame: Reach
) -> WindowSpec:
    """Build a window spec using only expanding frames, since Spark fully recomputes frames that drop rows."""
    window = Window.partitionBy(*partition_cols)
    if frame is Reach.AFTER:
        return window.orderBy(*map(desc, order_cols)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    end = {Reach.BEFORE: -1, Reach.THROUGH: 0, Reach.WHOLE: Window.unboundedFollowing}[
        frame
    ]
    return window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)


def _compute_carry_totals(
    skewed_df: DataFrame,
    slices: SliceBoundaries,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    per_slice = skewed_df.groupBy(
        struct(*slices.keys).alias("_carried_key"),
        slices.number().alias("_carried_slice"),
    )
    totals = per_slice.agg(
        *[agg.aggregate().alias(name) for name, agg in aggregates.items()]
    )
    carry_cols = []
    for name, agg in aggregates.items():
        frame = Reach.BEFORE if agg.reach is Reach.THROUGH else agg.reach
        window = _window_spec(["_carried_key"], ["_carried_slice"], frame)
        carry_cols.append(agg.aggregate(name).over(window).alias(f"_carried_{name}"))
    return totals.select("_carried_key", "_carried_slice", *carry_cols)


def with_running_aggregates(
    df: DataFrame,
    slices: SliceBoundaries,
    once_per: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, using the partition keys and sort order of ``slices``.

    The sort order must be unique within a key, except for exact duplicates, which are deduplicated on ``once_per``.
    """
    partition_cols = [*slices.keys, SLICE_COLUMN]
    if once_per:
        sliced = drop_consecutive_duplicates(
            slices.assign(df),
            once_per,
            Window.partitionBy(*partition_cols).orderBy(*slices.order),
        )
    else:
        sliced = df.withColumn(SLICE_COLUMN, slices.number())
    result = sliced.withColumns(
        {
            name: agg.aggregate().over(
                _window_spec(partition_cols, slices.order, agg.reach)
            )
            for name, agg in aggregates.items()
        }
    )
    if not slices.has_cuts:
        return result.drop(SLICE_COLUMN)

    skewed_df = df.filter(slices.key_is_cut())
    carry_totals = _compute_carry_totals(
        skewed_df.distinct() if once_per else skewed_df, slices, aggregates
    )
    join_condition = (struct(*slices.keys) == col("_carried_key")) & expr(
        f"{SLICE_COLUMN} = _carried_slice"
    )
    return (
        result.join(broadcast(carry_totals), join_condition, "left")
        .withColumns(
            {
                name: agg.combine(name, f"_carried_{name}")
                for name, agg in aggregates.items()
            }
        )
        .drop(SLICE_COLUMN, *carry_totals.columns)
    )


def with_position(df: DataFrame, slices: SliceBoundaries) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the key's row count ``n_rows``."""
    return with_running_aggregates(
        df,
        slices,
        position=RunningAggregate("sum", "1"),
        n_rows=RunningAggregate("sum", "1", Reach.WHOLE),
    )


def get_row_at(
    df: DataFrame, slices: SliceBoundaries, position_fn: Callable[[int], int]
) -> Row | None:
    """Return the row at the 1-based position ``position_fn(row_count)`` of a table with no partition keys.

    Counts the rows per slice, then recursively splits the slice containing the position until it is small enough to
    sort.
    """
    sizes = sorted(
        df.withColumn(SLICE_COLUMN, slices.number())
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    position = position_fn(sum(size for _, size in sizes))
    for slice_id, size in sizes:
        if position <= size:
            slice_df = df.filter(slices.holds(slice_id))
            if size > MAX_SORTED_ROWS and len(sizes) > 1:
                slice_df = materialize(slice_df)
                return get_row_at(
                    slice_df,
                    SliceBoundaries.sample(slice_df, [], slices.order),
                    lambda _: position,
                )
            numbered = slice_df.withColumn(
                "_place", row_number().over(Window.orderBy(*slices.order))
            )
            return numbered.filter(f"_place = {position}").drop("_place").first()
        position -= size
    return None
