"""Aggregates of the beneficiary's onward payments after each transfer, computed without a pairwise self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, struct

from ledgerwatch.functions.times import epoch_micros
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.running import (
    Reach,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.sources.scratch import materialize


def with_onward_transfers(transfers: DataFrame, window_micros: int) -> DataFrame:
    """Return distinct transfers whose beneficiary made a payment within the following ``window_micros``.

    Adds ``n_onward``, ``n_beneficiaries``, ``amount_out``, ``first_onward_tx_id`` and ``gap_micros`` to summarize those
    onward payments.

    Time is bucketed into blocks of the window length, so a window covers a suffix of one block and a prefix of the
    next. Each outgoing payment is emitted into its own block and the previous one at the same offset, which makes both
    parts running aggregates. To count distinct beneficiaries, each payment adds one, which is cancelled out if the
    window also contains the account's previous payment to that beneficiary.
    """
    timestamped = transfers.withColumn("at", epoch_micros("ts"))
    parties = timestamped.selectExpr(
        "stack(2, payer_id, true, beneficiary_id, false) AS (account_id, pays)"
    )
    intermediaries = materialize(
        parties.groupBy("account_id")
        .agg(F.expr("min(pays) < max(pays) AS both"))
        .filter("both")
    )
    sent, received = (
        lookup(
            timestamped.withColumn("account_id", col(account_col)),
            intermediaries,
            "account_id",
            "left_semi",
        )
        for account_col in ("payer_id", "beneficiary_id")
    )
    sent = materialize(sent)
    pair_slices = SliceBoundaries.sample(
        sent, ["account_id", "beneficiary_id"], ["at", "tx_id"]
    )
    sent_events = (
        with_running_aggregates(
            sent,
            pair_slices,
            "tx_id",
            previous=RunningAggregate("max", "at", Reach.BEFORE),
        )
        .withColumn("since", greatest("previous", col("at") - window_micros))
        .withColumns(
            {
                "start": F.expr(f"at - pmod(at, {window_micros})"),
                "onward": struct("at", "tx_id", "amount"),
            }
        )
        .selectExpr(
            "account_id",
            "tx_id",
            f"""stack(3, 0, start, at - start, false, onward, 1,
                         1, start - {window_micros}, at - start, true, onward, 0,
                         2, since - pmod(since, {window_micros}), pmod(since, {window_micros}), since < start, NULL,
                            IF(since < start, 1, -1)) AS (kind, block, offset, is_next, onward, news)""",
        )
    )
    offset = pmod("at", window_micros)
    received_events = received.distinct().withColumns(
        {"kind": lit(3), "block": col("at") - offset, "offset": offset}
    )
    events = materialize(
        received_events.unionByName(sent_events, allowMissingColumns=True)
    )

    metric_exprs = {
        "n": "INT(onward IS NOT NULL)",
        "news": "news",
        "amount": "onward.amount",
        "first": "onward",
    }
    partial_aggregates = {
        f"{prefix}_{name}": RunningAggregate(
            "min" if name == "first" else "sum", f"IF({condition}, {expr}, NULL)", frame
        )
        for prefix, condition, frame in (
            ("own", "NOT is_next", Reach.AFTER),
            ("next", "is_next", Reach.BEFORE),
        )
        for name, expr in metric_exprs.items()
    }
    slices = SliceBoundaries.sample(
        events, ["account_id", "block"], ["offset", "kind", "tx_id"]
    )
    return (
        with_running_aggregates(events, slices, **partial_aggregates)
        .withColumn("first", coalesce("own_first", "next_first"))
        .filter("kind = 3 AND first IS NOT NULL")
        .selectExpr(
            *transfers.columns,
            "nvl(own_n, 0) + nvl(next_n, 0) AS n_onward",
            "nvl(own_news, 0) + nvl(next_news, 0) AS n_beneficiaries",
            "nvl(own_amount, 0) + nvl(next_amount, 0) AS amount_out",
            "first.tx_id AS first_onward_tx_id",
            "first.at - at AS gap_micros",
        )
    )
