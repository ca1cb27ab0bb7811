"""Exact comparison of payment amounts with each payer's historical amounts, without a pairwise join.

Both sides are unioned and ordered by amount, and a running count of the historical amounts gives each rank. A skewed
payer is split into slices like any other ordered key, so no single task holds that payer's entire baseline.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.running import (
    Reach,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.sources.scratch import materialize, release


def _compute_medians(amount_counts: DataFrame) -> DataFrame:
    """Compute each payer's median from the one or two distinct amounts at the baseline's middle positions."""
    middle_rows = amount_counts.filter(
        "n_below <= n_baseline DIV 2 AND n_below + n_equal > (n_baseline - 1) DIV 2"
    )
    return middle_rows.groupBy("payer_id").agg(
        expr("min(amount) + (max(amount) - min(amount)) / 2 AS usual_amount")
    )


def compare_to_baselines(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Return each payment's ``tx_id``, ``payer_id`` and ``amount``, compared with its payer's baseline: the positive
    amounts in ``history``. Both inputs must be deduplicated.

    ``n_baseline`` is the baseline size, ``usual_amount`` its median, ``amount_ratio`` the amount divided by that
    median, and ``share_below`` the fraction of baseline amounts that are strictly smaller. Metrics are null when the
    baseline or amount they depend on is missing.
    """
    amount_counts = (
        history.filter("amount > 0")
        .groupBy("payer_id", "amount")
        .agg(expr("count(*) AS n_equal"))
    )
    current = payments.selectExpr("tx_id", "payer_id", "amount", "0L AS n_equal")
    combined = materialize(current.unionByName(amount_counts, allowMissingColumns=True))
    ranked = materialize(
        with_running_aggregates(
            combined,
            SliceBoundaries.sample(
                combined, ["payer_id"], ["amount", "n_equal", "tx_id"]
            ),
            n_below=RunningAggregate("sum", "n_equal", Reach.BEFORE),
            n_baseline=RunningAggregate("sum", "n_equal", Reach.WHOLE),
        ).fillna({"n_below": 0})
    )
    release(combined)
    return lookup(
        ranked.filter("n_equal = 0"),
        _compute_medians(ranked.filter("n_equal > 0")),
        "payer_id",
    ).selectExpr(
        *("tx_id", "payer_id", "amount", "n_baseline", "usual_amount"),
        "amount / usual_amount AS amount_ratio",
        "IF(amount IS NULL, NULL, try_divide(n_below, n_baseline)) AS share_below",
    )
