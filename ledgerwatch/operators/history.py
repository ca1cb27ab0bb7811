"""Windowed counts over each payer's history, for rules and features.

A payment's history is its payer's payments up to and including itself, ordered by time and ID. All counts in one call
share a single shuffle of the payments. Each takes linear time, because a count over a time window is the running count
minus the running count of expired rows.

Skewed payers are split into slices. Each slice receives *carry rows* with the state it needs from earlier slices, so
the same window functions still give exact results:

* a payment that expires from a time window during a later slice is copied into that slice;
* payments that stay in the window throughout a slice are aggregated into one row weighted by their count;
* the last N payments before a slice are copied into it, for last-N counts.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    get,
    lag,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
)

from ledgerwatch.functions.times import MICROS_PER_DAY, epoch_micros
from ledgerwatch.operators.running import (
    Reach,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.operators.slices import (
    SLICE_COLUMN,
    SliceBoundaries,
    drop_consecutive_duplicates,
)
from ledgerwatch.session import repartition_with_min_tasks
from ledgerwatch.sources.scratch import materialize

# A task buffers its payments once per sort order required by the windows and the join.
ROWS_PER_TASK = 250_000

# Exceeds the interval between any two timestamps, but can be added to one without overflow.
_MAX_SPAN_MICROS = 20_000 * 366 * MICROS_PER_DAY


@dataclass(frozen=True)
class HistoryCount:
    """A count of the payments in a payer's history that satisfy the SQL condition ``where``.

    ``within`` is the maximum age in microseconds, inclusive. ``same`` lists columns that must match the current
    payment; nulls never match. Alternatively, ``among_last`` limits the count to the last N payments of any age.
    """

    where: str = "true"
    within: int | None = None
    same: tuple[str, ...] = ()
    among_last: int | None = None

    def __post_init__(self):
        if self.among_last is not None and (
            self.among_last < 1 or self.within is not None or self.same
        ):
            raise ValueError(
                "among_last must be positive, and cannot be combined with within or same"
            )
        if self.within is not None:
            if self.within < 0:
                raise ValueError("within must not be negative")
            object.__setattr__(
                self, "within", round(min(self.within, _MAX_SPAN_MICROS))
            )

    @property
    def name(self) -> str:
        """The name of the column added by ``with_history_counts``. Equal counts share a name and are computed once."""
        return "history_" + hashlib.sha256(repr(self).encode()).hexdigest()[:12]

    @property
    def column(self) -> Column:
        """The count column in the output of ``with_history_counts``."""
        return col(self.name)

    @property
    def counts_row(self) -> str:
        """A SQL predicate for whether a payment is eligible to be counted. Never evaluates to null."""
        return " AND ".join(
            [
                f"coalesce({self.where}, false)",
                *[f"{name} IS NOT NULL" for name in self.same],
            ]
        )


def _get_match_columns(counts: Iterable[HistoryCount]) -> list[str]:
    return sorted({name for count in counts for name in count.same})


def _time_range_carry_rows(
    skewed_df: DataFrame, counts: Sequence[HistoryCount]
) -> DataFrame:
    """Build carry rows per slice: one for each payment expiring in it, plus totals of those that stay in the window."""
    match_cols = _get_match_columns(counts)
    group_cols = ["payer_id", "_count_no", *match_cols]
    stack_rows = [
        ", ".join(
            [
                str(index),
                *[f"IF({name in count.same}, {name}, NULL)" for name in match_cols],
                f"IF(_leaves_{count.name} = {SLICE_COLUMN}, 0, {count.name})",
                f"IF(_leaves_{count.name} > {SLICE_COLUMN} AND {count.name} > 0, _leaves_{count.name}, NULL)",
            ]
        )
        for index, count in enumerate(counts)
    ]
    stack_expr = f"stack({len(counts)}, {', '.join(stack_rows)}) AS ({', '.join(group_cols[1:])}, _weight, _leaves)"
    entries = skewed_df.selectExpr("payer_id", SLICE_COLUMN, "_at", stack_expr)

    expiring = entries.filter("_leaves IS NOT NULL").selectExpr(
        *group_cols, f"_leaves AS {SLICE_COLUMN}", "_at", "_weight"
    )
    by_slice = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    unexpired = (
        entries.selectExpr(
            *group_cols,
            f"stack(2, {SLICE_COLUMN}, _weight, 0L, _leaves, 0L, _weight) AS ({SLICE_COLUMN}, _in, _out)",
        )
        .filter(f"{SLICE_COLUMN} IS NOT NULL")
        .groupBy(*group_cols, SLICE_COLUMN)
        .agg(expr("sum(_in) AS _in"), expr("sum(_out) AS _out"))
        .select(
            *group_cols,
            SLICE_COLUMN,
            (expr("sum(_in - _out)").over(by_slice) - col("_in")).alias("_weight"),
        )
        .filter("_weight > 0")
    )
    weights = [
        f"IF(_count_no = {index}, _weight, 0) AS {count.name}"
        for index, count in enumerate(counts)
    ]
    return expiring.unionByName(unexpired, allowMissingColumns=True).selectExpr(
        "payer_id", *match_cols, SLICE_COLUMN, "_at", *weights
    )


def _last_n_carry_rows(
    skewed_df: DataFrame, counts: Sequence[HistoryCount], order_cols: Sequence[str]
) -> DataFrame:
    """Build carry rows for the last N payments before each slice.

    They all use the timestamp of the latest one so that they sort after other carry rows.
    """
    last_n = max(count.among_last for count in counts)
    count_cols = [count.name for count in counts]
    newest_first = Window.partitionBy("payer_id", SLICE_COLUMN).orderBy(
        *map(desc, order_cols)
    )
    slice_tails = skewed_df.withColumn("_age", row_number().over(newest_first)).filter(
        f"_age <= {last_n}"
    )

    payer_window = Window.partitionBy("payer_id").orderBy(*order_cols)
    return (
        slice_tails.select(
            "payer_id",
            SLICE_COLUMN,
            lag(SLICE_COLUMN).over(payer_window).alias("_previous_slice"),
            lag("_at").over(payer_window).alias("_at"),
            collect_list(struct(*count_cols))
            .over(payer_window.rowsBetween(-last_n, -1))
            .alias("_earlier"),
        )
        .filter(f"_previous_slice < {SLICE_COLUMN}")
        .selectExpr(
            "payer_id", SLICE_COLUMN, "_at", "posexplode(_earlier) AS (_index, _values)"
        )
        .selectExpr(
            "payer_id", SLICE_COLUMN, "_at", f"_index - {last_n} AS _turn", "_values.*"
        )
    )


def _build_carry_rows(
    weighted: DataFrame, counts: Sequence[HistoryCount], slices: SliceBoundaries
) -> Iterator[DataFrame]:
    time_range_counts = [count for count in counts if count.among_last is None]
    last_n_counts = [count for count in counts if count.among_last is not None]

    def get_expiry_slice(count: HistoryCount) -> Column:
        if count.within is None:
            return expr("INT(NULL)")
        expiry = {"_at": expr(f"_at + {count.within + 1}"), "_turn": lit(-1)}
        return when(count.column > 0, slices.number(expiry))

    skewed_df = weighted.filter(slices.key_is_cut()).select(
        *dict.fromkeys(
            [
                "payer_id",
                *slices.order,
                *_get_match_columns(counts),
                *[count.name for count in counts],
            ]
        ),
        slices.number().alias(SLICE_COLUMN),
        *[
            get_expiry_slice(count).alias(f"_leaves_{count.name}")
            for count in time_range_counts
        ],
    )
    skewed_df = materialize(skewed_df.distinct())
    if time_range_counts:
        yield _time_range_carry_rows(skewed_df, time_range_counts)
    if last_n_counts:
        yield _last_n_carry_rows(skewed_df, last_n_counts, slices.order)


def _count_in_slices(
    df: DataFrame, counts: Sequence[HistoryCount], ties: Sequence[str]
) -> DataFrame:
    """Replace the row weights in each count column with windowed counts. Carry rows sort before a slice's payments."""
    for match_cols in sorted({count.same for count in counts}):
        partition = f"PARTITION BY {', '.join(['payer_id', SLICE_COLUMN, *match_cols])}"
        running_counts, totals = {}, {}
        for count in (count for count in counts if count.same == match_cols):
            start = "UNBOUNDED" if count.among_last is None else count.among_last - 1
            running_window = f"{partition} ORDER BY {', '.join(['_at', '_turn', *ties])} ROWS {start} PRECEDING"
            running_counts[f"_seen_{count.name}"] = expr(
                f"sum({count.name}) OVER ({running_window})"
            )
            expired = "0"
            if count.within is not None:
                expired_frame = f"ORDER BY _at RANGE BETWEEN UNBOUNDED PRECEDING AND {count.within + 1} PRECEDING"
                expired = f"coalesce(sum(IF(_at IS NULL, 0, {count.name})) OVER ({partition} {expired_frame}), 0)"
            totals[count.name] = expr(f"_seen_{count.name} - {expired}")
        df = df.withColumns(running_counts).withColumns(totals).drop(*running_counts)
    return df


def _sample_slices(
    weighted: DataFrame, counts: Sequence[HistoryCount], ties: Sequence[str]
) -> SliceBoundaries:
    """Sample slice boundaries that balance both payments and carry rows, even when a burst expires all at once.

    Half of the sampled rows are shifted to their expiry time and sort just before payments made at that time.
    """
    expiry_offsets = [count.within + 1 for count in counts if count.within is not None]
    shifts = lit([0] * max(len(expiry_offsets), 1) + expiry_offsets)
    shift = get(shifts, pmod(F.hash("tx_id"), size(shifts)))
    positions = weighted.withColumns(
        {"_at": col("_at") + shift, "_turn": when(shift > 0, -1).otherwise(0)}
    )
    return SliceBoundaries.sample(positions, ["payer_id"], ["_at", "_turn", *ties])


def slice_history(
    payments: DataFrame,
    counts: Sequence[HistoryCount],
    time: str = "ts",
    ties: Sequence[str] = ("tx_id",),
) -> tuple[DataFrame, SliceBoundaries]:
    """Return the payments and carry rows with slice IDs, and the slice boundaries. Only payments have ``_turn`` 0."""
    weights = {count.name: expr(f"BIGINT({count.counts_row})") for count in counts}
    weighted = payments.withColumns(
        {"_at": epoch_micros(time), "_turn": lit(0), **weights}
    )
    slices = _sample_slices(weighted, counts, ties)
    df = slices.assign(weighted)
    for carry_rows in (
        _build_carry_rows(weighted, counts, slices) if slices.has_cuts else ()
    ):
        df = df.unionByName(carry_rows, allowMissingColumns=True)
    return df, slices


def with_history_counts(
    payments: DataFrame,
    counts: Iterable[HistoryCount],
    payer_lookup: DataFrame | None = None,
    time: str = "ts",
    ties: Sequence[str] = ("tx_id",),
) -> DataFrame:
    """Deduplicate payments and add one column per count. Rows sharing a ``tx_id`` must be exact duplicates.

    ``payments`` is first sampled to detect skewed payers, so it should be a scan or a materialized table.
    ``payer_lookup`` must have at most one row per ``payer_id``. It is left-joined using the existing partitioning from
    the counts, which avoids both join skew and another shuffle of the payments.
    """
    counts = list(dict.fromkeys(counts))
    df, slices = slice_history(payments, counts, time, ties)
    # If no key is split, the slice ID is a constant, which Spark removes from the window partitioning.
    keys = ["payer_id", SLICE_COLUMN] if slices.has_cuts else ["payer_id"]
    df = repartition_with_min_tasks(df, slices.n_rows / ROWS_PER_TASK, *keys)
    df = drop_consecutive_duplicates(
        df, "tx_id", Window.partitionBy("payer_id", SLICE_COLUMN).orderBy(*slices.order)
    )
    counted = _count_in_slices(df, counts, ties).filter("_turn = 0")
    if payer_lookup is not None and slices.has_cuts:
        counted = counted.join(
            slices.spread(payer_lookup), ["payer_id", SLICE_COLUMN], "left"
        )
    elif payer_lookup is not None:
        counted = counted.join(payer_lookup, "payer_id", "left")
    return counted.drop("_at", "_turn", SLICE_COLUMN)


def with_exposure(payments: DataFrame, window_micros: int) -> DataFrame:
    """Deduplicate payments and add ``n_in_span``, ``amount_in_span`` and ``max_in_span``, aggregated over the payer's
    history in the trailing ``window_micros``.

    Running maxima cannot be subtracted, and subtracting running sums of amounts would lose precision. Instead, time is
    bucketed into blocks of the window length. Any window covers a suffix of one block and a prefix of the next, and
    both are running aggregates.
    """
    exploded = (
        payments.withColumns(
            {"_at": epoch_micros("ts"), "_shift": expr("explode(array(0, 1))")}
        )
        .withColumn("_offset", expr(f"pmod(_at, {window_micros})"))
        .withColumn("_block", expr(f"(_at - _offset) DIV {window_micros} + _shift"))
    )
    current_block_amount = "IF(_shift = 0, amount, NULL)"
    prev_block_amount = "IF(_shift = 1, amount, NULL)"
    partial_aggregates = with_running_aggregates(
        exploded,
        SliceBoundaries.sample(
            exploded, ["payer_id", "_block"], ["_offset", "_shift", "tx_id"]
        ),
        once_per="tx_id",
        _own_n=RunningAggregate("sum", "1 - _shift"),
        _own_sum=RunningAggregate("sum", current_block_amount),
        _own_max=RunningAggregate("max", current_block_amount),
        _earlier_n=RunningAggregate("sum", "_shift", Reach.AFTER),
        _earlier_sum=RunningAggregate("sum", prev_block_amount, Reach.AFTER),
        _earlier_max=RunningAggregate("max", prev_block_amount, Reach.AFTER),
    )
    return partial_aggregates.filter("_shift = 0").selectExpr(
        *payments.columns,
        "_own_n + coalesce(_earlier_n, 0) AS n_in_span",
        "coalesce(_own_sum + _earlier_sum, _own_sum, _earlier_sum) AS amount_in_span",
        "greatest(_own_max, _earlier_max) AS max_in_span",
    )
