"""Behavioural drift detection: the surprisal of each payer's recent payments under a per-payer Markov model.

A payment's category (``kind``) combines its rail, its amount's order of magnitude, and whether it was made at night.
Transition probabilities between categories are estimated from the payer's earlier payments. Sparse estimates are
smoothed toward the payer's category distribution, which is in turn smoothed toward the global distribution.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, datediff, expr, lit

from ledgerwatch.ml.features import RAILS
from ledgerwatch.operators.running import (
    Reach,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.sources.scratch import materialize

_PAYMENT_CATEGORY_SQL = f"""concat_ws(' ',
    IF(payment_system IN {RAILS}, payment_system, 'other'),
    CASE WHEN amount < 1000 THEN 'small' WHEN amount < 10000 THEN 'medium' WHEN amount < 100000 THEN 'large'
         WHEN amount IS NOT NULL THEN 'huge' ELSE 'unknown' END,
    IF(hour(ts) <= 5, 'night', 'day'))"""
_N_PAYMENT_CATEGORIES = (len(RAILS) + 1) * 5 * 2

# Smoothing pseudo-count: the prior carries as much weight as this many of the payer's own observations.
_PRIOR_WEIGHT = 5


def _count_transitions(payments: DataFrame, recent_days: int) -> DataFrame:
    """Count each payer's category transitions in the earlier and recent periods. The result has few rows per payer."""
    last_day = payments.agg(expr("DATE(max(ts))")).first()[0]
    categorized = payments.selectExpr(
        "tx_id", "payer_id", "ts", f"{_PAYMENT_CATEGORY_SQL} AS kind"
    )
    slices = SliceBoundaries.sample(categorized, ["payer_id"], ["ts", "tx_id"])
    return (
        with_running_aggregates(
            categorized,
            slices,
            once_per="tx_id",
            previous=RunningAggregate("max", "struct(ts, tx_id, kind)", Reach.BEFORE),
        )
        .withColumn(
            "is_recent", datediff(lit(last_day), expr("DATE(ts)")) < recent_days
        )
        .groupBy(
            "payer_id", expr("nvl(previous.kind, 'start') AS previous_kind"), "kind"
        )
        .agg(
            expr("count_if(NOT is_recent) AS earlier"),
            expr("count_if(is_recent) AS recent"),
        )
    )


def _surprisal_sql(n_held_out: int) -> str:
    """Return SQL for a transition's surprisal in bits. Earlier transitions use leave-one-out to score like new ones."""

    def smoothed_prob_sql(
        count: str, total: str, prior: str, prior_weight: int = _PRIOR_WEIGHT
    ) -> str:
        return f"({count} - {n_held_out} + {prior_weight} * {prior}) / ({total} - {n_held_out} + {prior_weight})"

    global_prob = smoothed_prob_sql(
        "all_of_kind",
        "all_payments",
        f"(1 / {_N_PAYMENT_CATEGORIES})",
        _N_PAYMENT_CATEGORIES,
    )
    payer_prob = smoothed_prob_sql("own_of_kind", "own_payments", global_prob)
    return f"-log2({smoothed_prob_sql('earlier', 'own_after', payer_prob)})"


def compute_drift_scores(payments: DataFrame, recent_days: int) -> DataFrame:
    """Return each payer's mean surprisal for earlier and recent payments, and the increase as ``drift_score``.

    The score is shrunk toward zero for payers with few payments in either period, and is null if either has none.
    ``oddest_transition`` is the recent transition with the highest surprisal.
    """
    transitions = materialize(_count_transitions(payments, recent_days))
    # There are only 40 categories, which bounds both the size of this table and the number of rows per payer.
    global_counts = transitions.groupBy("kind").agg(expr("sum(earlier) AS all_of_kind"))
    global_counts = global_counts.withColumn(
        "all_payments", expr("sum(all_of_kind) OVER ()")
    )
    window_keys = {
        "own_payments": [],
        "own_of_kind": ["kind"],
        "own_after": ["previous_kind"],
    }
    payer_totals = {
        name: F.sum("earlier").over(Window.partitionBy("payer_id", *keys))
        for name, keys in window_keys.items()
    }
    top_transition = f"max(IF(recent > 0, struct(round({_surprisal_sql(0)}, 9), concat(previous_kind, ' -> ', kind) AS step), NULL))"
    shrinkage = (
        f"least(n_earlier, n_recent) / (least(n_earlier, n_recent) + {_PRIOR_WEIGHT})"
    )
    return (
        transitions.repartition("payer_id")
        .withColumns(payer_totals)
        .join(broadcast(global_counts), "kind")
        .groupBy("payer_id")
        .agg(
            expr("sum(earlier) AS n_earlier"),
            expr("sum(recent) AS n_recent"),
            expr(
                f"try_divide(sum(IF(earlier > 0, earlier * {_surprisal_sql(1)}, 0)), sum(earlier)) AS earlier_surprise"
            ),
            expr(
                f"try_divide(sum(recent * {_surprisal_sql(0)}), sum(recent)) AS recent_surprise"
            ),
            expr(f"{top_transition}.step AS oddest_transition"),
        )
        .withColumn(
            "drift_score", expr(f"(recent_surprise - earlier_surprise) * {shrinkage}")
        )
    )
