"""Blending of the rule score, classifier probability and anomaly score into risk labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgerwatch.functions.verdicts import (
    HIGH_RISK,
    LOW,
    MEDIUM,
    SCORE_DECIMALS,
    STR,
    STR_REVIEW,
    SUSPICIOUS,
    label_from_ensemble_score,
    label_from_probability,
)

# The rule score that normalizes to 1 in the blend. Higher scores are not clipped.
FULL_RULE_SCORE = 200

BLEND_COLUMNS = ("ml_prob_str", "ml_label", "norm_det", "combined_score", "final_flag")
ENSEMBLE_COLUMNS = (
    "tx_id",
    "model_prob",
    "anom_score",
    "ensemble_prob",
    "ensemble_pred",
)


def min_max_scale(
    col_name: str, min_value: float | None, max_value: float | None
) -> Column:
    """Scale a column from the given range to [0, 1]. Nulls, and all values of a constant column, become 0."""
    if min_value is None:
        return lit(0.0)
    return coalesce(
        (col(col_name) - min_value) / (max_value - min_value + 1e-12), lit(0.0)
    )


def with_blended_risk(df: DataFrame) -> DataFrame:
    """Blend ``score`` and ``ml_prob_str`` into ``combined_score`` and ``final_flag``.

    Nulls in either input are treated as 0. A high model probability alone can escalate the flag, but never lowers it.
    """
    probability = col("ml_prob_str")
    blended = df.withColumns(
        {
            "ml_label": when(
                probability.isNotNull(), label_from_probability(probability)
            ),
            "ml_prob_str": coalesce(probability, lit(0.0)),
            "norm_det": expr(f"nvl(score, 0) / {FULL_RULE_SCORE}"),
        }
    ).withColumn(
        "combined_score",
        expr(f"round(0.6D * norm_det + 0.4D * ml_prob_str, {SCORE_DECIMALS})"),
    )
    final_flag = f"""CASE WHEN ml_label = '{STR_REVIEW}' OR combined_score >= 0.75D THEN '{STR}'
                          WHEN ml_label = '{SUSPICIOUS}' OR combined_score >= 0.5D THEN '{HIGH_RISK}'
                          WHEN combined_score >= 0.3D THEN '{MEDIUM}' ELSE '{LOW}' END"""
    return blended.withColumn("final_flag", expr(final_flag))


def with_ensemble_score(df: DataFrame, probability_col: str) -> DataFrame:
    """Blend ``probability_col`` (copied to ``model_prob``) with ``anom_score`` into ``ensemble_prob`` and its label."""
    ensemble_prob = expr(
        f"round(0.6D * {probability_col} + 0.4D * anom_score, {SCORE_DECIMALS})"
    )
    scored = df.withColumns(
        {"model_prob": col(probability_col), "ensemble_prob": ensemble_prob}
    )
    return scored.withColumn(
        "ensemble_pred", label_from_ensemble_score("ensemble_prob")
    )
