"""Shared views of the audit archive and the scores that earlier models logged for it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerwatch.functions.verdicts import (
    PROBABILITY_COLUMNS,
    label_by_threshold,
    most_likely_class,
)
from ledgerwatch.ml import metrics
from ledgerwatch.ml.attribution import (
    N_EXPLAINED,
    get_riskiest_payment_ids,
    with_contributions,
)
from ledgerwatch.ml.blending import (
    ENSEMBLE_COLUMNS,
    min_max_scale,
    with_blended_risk,
    with_ensemble_score,
)
from ledgerwatch.ml.features import build_features, build_features_for_payments
from ledgerwatch.ml.labels import with_labels
from ledgerwatch.ml.model import TreeModel
from ledgerwatch.sources.tables import Tables

# Models whose logged scores are used in the blended score and the ensemble score.
BLEND_MODEL, ENSEMBLE_MODEL = "forest", "boosted"


def read_logged_scores(
    tables: Tables, model_name: str | None, *columns: str
) -> DataFrame:
    """Read a model's logged scores, with one row per payment."""
    return tables.by_payment(
        "model_scores", *columns, where=col("model_name") == lit(model_name)
    )


def get_archive_labels(tables: Tables) -> DataFrame:
    """Label each audit record from its latest review, falling back to its own flag."""
    return with_labels(
        tables.by_payment("audit_archive", "flag"),
        tables.read("review_flags"),
        fallback_flag="flag",
    )


def get_labelled_scores(tables: Tables) -> DataFrame:
    """Return every model's probabilities for archived payments, with the true ``label`` and ``predicted`` class."""
    scores = tables.distinct("model_scores", *PROBABILITY_COLUMNS).withColumn(
        "predicted", most_likely_class()
    )
    return scores.join(get_archive_labels(tables).select("tx_id", "label"), "tx_id")


def compute_blended_scores(tables: Tables, *columns: str) -> DataFrame:
    """Blend each audit record's ``score`` with the logged probability to derive a final flag, keeping ``columns``."""
    probabilities = read_logged_scores(
        tables, BLEND_MODEL, "prob_str"
    ).withColumnRenamed("prob_str", "ml_prob_str")
    return with_blended_risk(
        tables.by_payment("audit_archive", *columns, "score").join(
            probabilities, "tx_id", "left"
        )
    )


def compute_ensemble_scores(tables: Tables) -> DataFrame:
    """Combine the logged probability with the min-max scaled logged anomaly score."""
    scores = read_logged_scores(tables, ENSEMBLE_MODEL, "prob_str", "anomaly_raw")
    min_anomaly, max_anomaly = scores.agg(
        F.min("anomaly_raw"), F.max("anomaly_raw")
    ).first()
    scaled = scores.withColumn(
        "anom_score", min_max_scale("anomaly_raw", min_anomaly, max_anomaly)
    )
    return with_ensemble_score(scaled, "prob_str").select(*ENSEMBLE_COLUMNS)


def apply_best_model_threshold(tables: Tables) -> DataFrame:
    """Label the best-F1 model's scores using its tuned threshold. Return no rows if no model can be evaluated."""
    thresholds = metrics.best_thresholds(
        metrics.precision_recall_curve(get_labelled_scores(tables))
    )
    model_name, threshold = thresholds.filter("chosen").select(
        "model_name", "threshold"
    ).first() or (None, None)
    prediction = label_by_threshold(threshold).alias("ml_pred_by_threshold")
    scores = read_logged_scores(tables, model_name, "model_name", *PROBABILITY_COLUMNS)
    return scores.select(
        "tx_id", "model_name", expr("prob_str AS ml_prob_str"), prediction
    )


def compute_top_risk_contributions(
    tables: Tables,
    model: TreeModel,
    scores: DataFrame | None,
    n_payments: int = N_EXPLAINED,
) -> DataFrame:
    """Compute feature contributions for the riskiest payments by ensemble ``scores``, falling back to model scores."""
    archive = tables.read("audit_archive")
    riskiest_ids = (
        []
        if scores is None
        else get_riskiest_payment_ids(scores, "ensemble_prob", n_payments)
    )
    riskiest_ids = riskiest_ids or get_riskiest_payment_ids(
        model.with_risk(build_features(archive)), "ml_prob_str", n_payments
    )
    return with_contributions(build_features_for_payments(archive, riskiest_ids), model)
