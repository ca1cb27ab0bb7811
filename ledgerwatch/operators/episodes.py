"""Gap-based sessionization of each payer's payments into episodes, with exact results even for skewed payers."""

from pyspark.sql import DataFrame

from ledgerwatch.functions.times import epoch_micros
from ledgerwatch.operators.running import (
    Reach,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.sources.scratch import materialize


def with_episodes(
    payments: DataFrame, min_gap: int, id_col: str = "tx_id"
) -> DataFrame:
    """Deduplicate payments and add an ``episode`` struct and the 1-based position ``n_in_episode``.

    ``episode`` describes the episode's first payment: its ``id``, ``ts`` and ``at`` (in microseconds), the ``gap``
    before it, and the number of earlier payments by the payer (``n_earlier``).

    An episode starts at a payer's first payment (with a null gap) and at any payment made at least ``min_gap`` after
    the previous one.
    """
    timestamped = payments.withColumn("at", epoch_micros("ts"))
    slices = SliceBoundaries.sample(timestamped, ["payer_id"], ["at", id_col])
    with_previous = materialize(
        with_running_aggregates(
            timestamped,
            slices,
            id_col,
            previous=RunningAggregate("max", "at", Reach.BEFORE),
            place=RunningAggregate("sum", "1"),
        )
    )
    episode_start = f"""IF(at - previous < {min_gap}, NULL,
                     struct(place - 1 AS n_earlier, {id_col} AS id, ts, at, at - previous AS gap))"""
    return with_running_aggregates(
        with_previous, slices, episode=RunningAggregate("max", episode_start)
    ).selectExpr(
        *timestamped.columns, "episode", "place - episode.n_earlier AS n_in_episode"
    )
