"""Risk flags, class labels and the thresholds used to assign them.

Rules and the final blended score produce a *flag*. Models are trained on and predict a *label*.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from ledgerwatch.functions.columns import argmax_name

LOW = "Low"
MEDIUM = "Medium"
HIGH_RISK = "High-Risk"
STR = "STR"
CANDIDATE_FLAGS = (MEDIUM, HIGH_RISK, STR)

NORMAL = "Normal"
STR_REVIEW = "STR_review"
SUSPICIOUS = "Suspicious"
CLASSES = (NORMAL, STR_REVIEW, SUSPICIOUS)
PROBABILITY_COLUMNS = ("prob_normal", "prob_str", "prob_suspicious")

# Scores are rounded before being compared with a cutoff, so that 0.6 * 0.5 counts as 0.3.
SCORE_DECIMALS = 12


def label_by_cutoffs(
    value: Column, cutoffs: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the first cutoff that ``value`` meets or exceeds, or ``default`` if there is none."""
    return coalesce(
        *[when(value >= cutoff, label) for cutoff, label in cutoffs], lit(default)
    )


def label_from_flag(flag: Column) -> Column:
    """Map a flag to its class label. Unknown and null flags map to Normal."""
    return (
        when(flag == STR, STR_REVIEW)
        .when(flag.isin(HIGH_RISK, MEDIUM), SUSPICIOUS)
        .otherwise(NORMAL)
    )


def label_from_probability(probability: Column) -> Column:
    """Map a model's STR_review probability to a label using fixed cutoffs."""
    return label_by_cutoffs(
        probability, [(0.65, STR_REVIEW), (0.4, SUSPICIOUS)], NORMAL
    )


def label_from_forest_probability() -> Column:
    """Map a forest's ``prob_str`` to a label, rounding first so that tree summation order cannot affect the result."""
    return label_from_probability(F.round("prob_str", SCORE_DECIMALS))


def label_from_ensemble_score(score_col: str) -> Column:
    """Map a combined classifier and anomaly score to a label."""
    return label_by_cutoffs(
        col(score_col), [(0.55, STR_REVIEW), (0.35, SUSPICIOUS)], NORMAL
    )


def most_likely_class() -> Column:
    """Return the class with the highest probability. Ties resolve to the first in ``CLASSES``."""
    return argmax_name(CLASSES, array(*PROBABILITY_COLUMNS))


def label_by_threshold(threshold: float) -> Column:
    """Return STR_review if its probability is at least the tuned threshold, otherwise the most likely class."""
    return when(col("prob_str") >= threshold, STR_REVIEW).otherwise(most_likely_class())
