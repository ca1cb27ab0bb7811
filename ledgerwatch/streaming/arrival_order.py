"""Structuring detection in arrival order, without waiting for late payments.

Each payer has a list of small payments. An entry is permanently evicted when a payment arrives whose event time is more
than a day after its own. Rather than replaying the list, the job looks up each entry's *evictor* (the ``remover_*``
columns): the first such arrival from the same payer. The list length at any arrival is then a running sum of insertions
and evictions.

Between batches the lists are held in keyed state (see ``listed_payments``), read only for the payers in a batch.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from ledgerwatch.functions.times import MICROS_PER_DAY, epoch_micros, from_epoch_micros
from ledgerwatch.operators.running import RunningAggregate, with_running_aggregates
from ledgerwatch.operators.slices import SLICE_COLUMN, SliceBoundaries
from ledgerwatch.session import get_task_count
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.scratch import materialize, release
from ledgerwatch.streaming.feeds import StreamJob, deduplicate_within_partitions
from ledgerwatch.streaming.listed_payments import with_listed_payments
from ledgerwatch.streaming.payer_state import KeyLayout

MAX_PROBE_ROWS = 100_000

# Low-volume payers are matched in hash buckets, because one Python call per payer would cost more than the matching.
_BUCKETS_PER_TASK = 4
_ARRIVAL_ORDER = ("batch_no", "received", "tx_id")
_EVICTOR_COLUMNS = tuple(f"remover_{name}" for name in _ARRIVAL_ORDER)


def _find_next_greater(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each index, return the first later index whose value exceeds its threshold, or ``len(values)`` if none."""
    sparse_table = [np.append(values, np.iinfo(np.int64).max)]
    while (width := 1 << (len(sparse_table) - 1)) < len(values):
        prev_level = sparse_table[-1]
        sparse_table.append(
            np.maximum(prev_level, np.pad(prev_level[width:], (0, width), mode="edge"))
        )
    indexes = np.arange(1, len(values) + 1)
    for level in reversed(range(len(sparse_table))):
        indexes += (sparse_table[level][indexes] <= thresholds) * (1 << level)
    return indexes


def _find_evictors_in_group(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in ("payer_id", *_ARRIVAL_ORDER)])
    indexes = _find_next_greater(rows["made"].to_numpy(), rows["kept_until"].to_numpy())
    same_payer = pc.equal(
        rows["payer_id"].take(np.minimum(indexes, len(rows) - 1)), rows["payer_id"]
    ).to_numpy()
    evictor_indexes = pa.array(indexes, mask=~same_payer | (indexes == len(rows)))
    for name in _ARRIVAL_ORDER:
        rows = rows.append_column(f"remover_{name}", rows[name].take(evictor_indexes))
    return rows


def _with_evictors(rows: DataFrame, *group_columns: str) -> DataFrame:
    """Add each row's evictor columns, which are null unless the evictor is in the same group."""
    schema = rows.selectExpr(
        "*", *[f"{name} AS remover_{name}" for name in _ARRIVAL_ORDER]
    ).schema
    return rows.groupBy(*group_columns).applyInArrow(
        _find_evictors_in_group, schema.simpleString()
    )


def _with_later_slice(unmatched: DataFrame, split_key_rows: DataFrame) -> DataFrame:
    """Add ``later_slice``: the payer's first later slice that contains an evictor for the entry, or null if none."""
    # One value per slice, and the slice count is bounded, so this is safe to collect into arrays and broadcast.
    slice_maxima = split_key_rows.groupBy("payer_id", SLICE_COLUMN).agg(
        F.max("made").alias("newest")
    )
    payer_slices = slice_maxima.groupBy("payer_id").agg(
        expr(f"sort_array(collect_list(struct({SLICE_COLUMN}, newest))) AS slices")
    )
    later_slice_sql = f"get(filter(slices, other -> other.{SLICE_COLUMN} > {SLICE_COLUMN} AND other.newest > kept_until), 0).{SLICE_COLUMN}"
    joined = unmatched.join(broadcast(payer_slices), "payer_id", "left")
    return joined.withColumn("later_slice", expr(later_slice_sql)).drop("slices")


def _find_cross_slice_evictions(
    unmatched: DataFrame, split_key_rows: DataFrame
) -> DataFrame:
    """Find each entry's evictor by probing its ``later_slice``.

    If a slice has many probe rows, they are salted and the slice's own rows are replicated for each salt value.
    """
    join_keys = ["payer_id", SLICE_COLUMN]
    probes = unmatched.filter("later_slice IS NOT NULL").withColumn(
        SLICE_COLUMN, col("later_slice")
    )
    salt_counts = broadcast(
        probes.groupBy(*join_keys).agg(
            expr(f"CEIL(count(*) / {MAX_PROBE_ROWS}) AS n_parts")
        )
    )
    probes = probes.join(salt_counts, join_keys).withColumn(
        "part", expr("pmod(xxhash64(tx_id), n_parts)")
    )
    candidates = split_key_rows.join(salt_counts, join_keys).withColumn(
        "part", expr("explode(sequence(0, n_parts - 1))")
    )
    combined = probes.unionByName(candidates, allowMissingColumns=True).drop(
        *_EVICTOR_COLUMNS
    )
    return _with_evictors(combined, *join_keys, "part").filter(
        "later_slice IS NOT NULL"
    )


def _with_list_length(arrivals: DataFrame, evicted: DataFrame) -> DataFrame:
    key_columns = ["payer_id", "beneficiary_id"]
    events = arrivals.filter("beneficiary_id IS NOT NULL").selectExpr(
        *key_columns,
        "made",
        *_ARRIVAL_ORDER,
        "true AS is_arrival",
        "INT(is_entry) AS change",
    )
    evictions = (
        evicted.groupBy(*key_columns, *_EVICTOR_COLUMNS)
        .count()
        .selectExpr(*key_columns, "NULL", *_EVICTOR_COLUMNS, "false", "-count")
    )
    slices = SliceBoundaries.sample(
        events.union(evictions), key_columns, [*_ARRIVAL_ORDER, "is_arrival"]
    )
    return with_running_aggregates(
        events.union(evictions), slices, n_small=RunningAggregate("sum", "change")
    ).filter("is_arrival")


def _find_evicted_entries(
    rows: DataFrame, slices: SliceBoundaries, scratch_tables: list[DataFrame]
) -> DataFrame:
    """Return the entries that have an evictor in their own slice or a later one."""
    evicted = rows.filter("is_entry AND remover_tx_id IS NOT NULL")
    if not slices.has_cuts:
        return evicted
    split_key_rows = rows.filter(slices.key_is_cut())
    unmatched = _with_later_slice(
        split_key_rows.filter("is_entry AND remover_tx_id IS NULL"), split_key_rows
    )
    scratch_tables.append(
        cross_slice_evicted := materialize(
            _find_cross_slice_evictions(unmatched, split_key_rows)
        )
    )
    return evicted.union(cross_slice_evicted.select(evicted.columns))


class ArrivalOrderLists:
    """Passes each payment to ``emit`` on arrival, with an added ``n_small`` column.

    ``n_small`` counts the entries in the payer's list that have the same beneficiary.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: Location,
        emit: Callable[[DataFrame, int], None],
        hot_payers: Mapping[str, int] | None = None,
        small_amount: float = 20000,
        window_micros: int = MICROS_PER_DAY,
        n_buckets: int = 0,
    ):
        self.stream = stream
        self.folder = folder
        self.emit = emit
        self.small_amount = small_amount
        self.span = window_micros
        self._layout = KeyLayout.first(folder, hot_payers, n_buckets)

    def job(self, result: Callable[[], DataFrame]) -> StreamJob:
        """Build the streaming job that maintains the payment lists."""
        is_entry = (col("amount") <= self.small_amount) & col(
            "beneficiary_id"
        ).isNotNull()
        arrivals = deduplicate_within_partitions(self.stream, "tx_id").select(
            *("tx_id", "payer_id", "beneficiary_id"),
            epoch_micros("received_at").alias("received"),
            epoch_micros("ts").alias("made"),
            (epoch_micros("ts") + self.span).alias("kept_until"),
            is_entry.eqNullSafe(True).alias("is_entry"),
        )
        arrivals_with_state = with_listed_payments(arrivals, self._layout)
        return StreamJob(
            arrivals_with_state,
            self.folder / "checkpoint",
            self._process,
            result,
            output_mode="append",
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        scratch_tables = [batch_df := materialize(batch_df)]
        slices = SliceBoundaries.sample(batch_df, ["payer_id"], _ARRIVAL_ORDER)
        bucket = expr(
            f"pmod(xxhash64(payer_id), {_BUCKETS_PER_TASK * get_task_count(batch_df.sparkSession)})"
        )
        sliced = batch_df.withColumns({SLICE_COLUMN: slices.number(), "bundle": bucket})
        scratch_tables.append(
            rows := materialize(_with_evictors(sliced, "bundle", SLICE_COLUMN))
        )
        counted = _with_list_length(
            rows, _find_evicted_entries(rows, slices, scratch_tables)
        ).filter("batch_no = 1")
        self.emit(counted.withColumn("ts", from_epoch_micros("made")), batch_id)
        release(*scratch_tables)
