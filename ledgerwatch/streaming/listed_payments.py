"""Per-payer lists of small payments in Spark's keyed state store, used to detect structuring on arrival.

A key's state is read only when a payment arrives for it. The processor emits the stored list and the new arrivals, and
retains the entries that no arrival evicts. A hot payer is salted across several slices. From the other slices, each
slice needs only the *peaks* (suffix maxima): arrivals with a greater event time than every later arrival. Any entry
evicted by an arrival is also evicted by a peak. Low-volume payers may share a key, as in ``payer_state``.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from ledgerwatch.streaming.packed_list import PackedList, values_of
from ledgerwatch.streaming.payer_state import KeyLayout

_ROW_SCHEMA = """
    received long, tx_id string, beneficiary_id string, made long, kept_until long, is_entry boolean, member string"""

# Sentinel event time for entries re-emitted from state, so they cannot evict other entries.
_MIN_TIMESTAMP = -(2**62)


class _Arrival(NamedTuple):
    received: int
    tx_id: str
    beneficiary_id: str | None
    made: int
    kept_until: int
    is_entry: bool
    member: str | None = None


def _apply_arrivals(
    stored: list[_Arrival], is_own: Mapping[_Arrival, bool]
) -> tuple[list[_Arrival], list[tuple]]:
    """Apply arrivals to one payer's list. Return the updated list and the output rows, prefixed with ``batch_no``."""
    new_arrivals = sorted(is_own.keys() - stored[-1:])
    retained, max_event_time = [], _MIN_TIMESTAMP
    for row in reversed(stored + new_arrivals):
        is_active = row.is_entry and row.kept_until >= max_event_time
        if (is_active or not retained) and is_own.get(row, True):
            retained.append(row._replace(is_entry=is_active))
        max_event_time = max(max_event_time, row.made)
    state_rows = [
        (0, *entry._replace(made=_MIN_TIMESTAMP)) for entry in stored if entry.is_entry
    ]
    return retained[::-1], state_rows + [
        (1, *arrival) for arrival in new_arrivals if is_own[arrival]
    ]


class _PaymentListProcessor(StatefulProcessor):
    """Maintains the payment lists for each state key.

    A payer's stored list ends with its latest arrival, even if that is not an entry, because it is the only payment
    whose duplicates can still arrive.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.listed = PackedList(handle, "listed", _Arrival)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timer_values: TimerValues
    ) -> Iterator[pd.DataFrame]:
        entries_by_member, arrivals_by_member, output_rows = (
            defaultdict(list),
            defaultdict(dict),
            [],
        )
        for entry in self.listed.read():
            entries_by_member[entry.member].append(entry)
        for pdf in rows:
            for is_own, *values in values_of(pdf, ["is_own", *_Arrival._fields]):
                arrival = _Arrival._make(values)
                arrivals_by_member[arrival.member][arrival] = is_own

        for member, arrivals in arrivals_by_member.items():
            entries_by_member[member], member_rows = _apply_arrivals(
                entries_by_member[member], arrivals
            )
            output_rows += member_rows
        self.listed.replace(
            [entry for entries in entries_by_member.values() for entry in entries]
        )
        if output_rows:
            columns = ["payer_id", "batch_no", *_Arrival._fields]
            yield pd.DataFrame([(key[0], *row) for row in output_rows], columns=columns)


def _with_peak_flags(arrivals: DataFrame) -> DataFrame:
    """Add ``is_peak``, flagging hot payers' peaks within each Arrow batch: a superset of the micro-batch's peaks."""

    def flag_peaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pdf = batch.select(
                ["n_slices", "payer_id", "received", "tx_id", "made"]
            ).to_pandas()
            latest_first = pdf[pdf["n_slices"] > 1].sort_values(
                ["received", "tx_id"], ascending=False
            )
            suffix_maxima = latest_first[
                latest_first["made"]
                == latest_first.groupby("payer_id")["made"].cummax()
            ]
            peaks = suffix_maxima.drop_duplicates(["payer_id", "made"])
            yield batch.append_column("is_peak", pa.array(pdf.index.isin(peaks.index)))

    return arrivals.mapInArrow(
        flag_peaks, arrivals.withColumn("is_peak", expr("BOOLEAN(NULL)")).schema
    )


def with_listed_payments(arrivals: DataFrame, layout: KeyLayout) -> DataFrame:
    """Return a stream of deduplicated arrivals (``batch_no`` 1) and their payers' stored entries (``batch_no`` 0)."""
    salted = _with_peak_flags(
        arrivals.withColumn("n_slices", layout.n_slices())
    ).selectExpr(
        "*",
        "explode(IF(is_peak, sequence(0, n_slices - 1), array(pmod(hash(tx_id), n_slices)))) AS slice",
    )
    is_own = expr("slice = pmod(hash(tx_id), n_slices) AS is_own")
    keyed = salted.withColumn("member", layout.member()).select(
        is_own, *layout.key(col("slice")), *_Arrival._fields
    )
    schema = f"payer_id string, batch_no long, {_ROW_SCHEMA}"
    arrivals_with_state = keyed.groupBy("payer_id", "slice").transformWithStateInPandas(
        _PaymentListProcessor(), schema, "append", "none"
    )
    return arrivals_with_state.withColumn(
        "payer_id", coalesce("member", "payer_id")
    ).drop("member")
