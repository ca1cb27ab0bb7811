"""Inference and explanation jobs that use saved models and logged scores. No models are trained.

Jobs load their model from the ``model_trees`` table, or from a training job's output if ``model_dir`` is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit

from ledgerwatch.functions.columns import (
    zero_below_noise_floor,
    format_list_as_string,
    argmax_name,
)
from ledgerwatch.functions.verdicts import (
    CLASSES,
    PROBABILITY_COLUMNS,
    label_from_forest_probability,
)
from ledgerwatch.ml.attribution import (
    N_EXPLAINED,
    summarize_attributions,
    build_explanation_table,
    get_riskiest_payment_ids,
    with_contributions,
    with_shapley_values,
)
from ledgerwatch.ml.blending import BLEND_COLUMNS
from ledgerwatch.ml.features import DEFAULT_AS_OF, build_features, feature_vector
from ledgerwatch.ml.isolation import with_anomaly_scores
from ledgerwatch.ml.model import ModelKind, TreeModel
from ledgerwatch.plans import archive
from ledgerwatch.plans.datasets import current_features, current_scored_features
from ledgerwatch.plans.saved_models import load_saved_model
from ledgerwatch.sources import outputs
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.tables import Tables


def _score_payments(
    tables: Tables, model: TreeModel, as_of: datetime, screened: bool
) -> DataFrame:
    screened = screened or "det_score" in model.features
    return model.with_probabilities(
        (current_scored_features if screened else current_features)(tables, as_of)
    )


def stored_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Score all payments with a saved forest model and label them using fixed probability thresholds."""
    tables = Tables(spark, data_dir)
    scored = _score_payments(
        tables,
        load_saved_model(tables, ModelKind.FOREST, model_dir),
        as_of,
        screened=False,
    )
    predictions = scored.select(
        "tx_id", *PROBABILITY_COLUMNS, label_from_forest_probability().alias("ml_label")
    )
    return Outputs(spark, out_dir).publish(outputs.PREDICTIONS, predictions)


def stored_boosted_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Screen all payments, then run a saved boosted model on their features and screening score."""
    tables = Tables(spark, data_dir)
    scored = _score_payments(
        tables,
        load_saved_model(tables, ModelKind.BOOSTED, model_dir),
        as_of,
        screened=True,
    )
    predicted = argmax_name(
        CLASSES, expr("transform(outputs, margin -> round(margin, 9))")
    ).alias("predicted")
    predictions = scored.select("tx_id", "det_score", *PROBABILITY_COLUMNS, predicted)
    return Outputs(spark, out_dir).publish(outputs.PREDICTIONS, predictions)


def stored_anomaly_scoring(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score all payments with the saved isolation forest and scale the scores to [0, 1]."""
    tables = Tables(spark, data_dir)
    scored = with_anomaly_scores(
        current_features(tables, as_of), load_saved_model(tables, ModelKind.ISOLATION)
    )
    return scored.select(
        "tx_id",
        "mean_path",
        "raw_score",
        zero_below_noise_floor(col("anom_score")).alias("anom_score"),
    )


def thresholded_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the best logged model's tuned threshold to all its scores, overriding the argmax class."""
    tables = Tables(spark, data_dir)
    scored = archive.apply_best_model_threshold(tables).join(
        tables.by_payment("audit_archive", "score"), "tx_id", "left"
    )
    predictions = scored.withColumn("det_score", expr("DOUBLE(nvl(score, 0))")).drop(
        "score"
    )
    return Outputs(spark, out_dir).publish(outputs.PREDICTIONS, predictions)


def ensemble_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the logged classifier probability with the scaled anomaly score into one risk score and verdict."""
    return Outputs(spark, out_dir).publish(
        outputs.ENSEMBLE_SCORES,
        archive.compute_ensemble_scores(Tables(spark, data_dir)),
    )


def blended_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Blend each audit record's rule score with its logged model probability into the final flag."""
    tables = Tables(spark, data_dir)
    audit_cols = tables.read("audit_archive").columns
    blended = archive.compute_blended_scores(
        tables, *[name for name in audit_cols if name not in ("tx_id", "score")]
    )
    formatted = blended.select(*audit_cols, *BLEND_COLUMNS).withColumn(
        "reasons", format_list_as_string("reasons")
    )
    return (
        Outputs(spark, out_dir)
        .publish(outputs.COMBINED_RISK, formatted)
        .select("tx_id", *BLEND_COLUMNS)
    )


def _compute_top_risk_contributions(
    tables: Tables, model: TreeModel, n_payments: int
) -> DataFrame:
    scores = (
        archive.compute_ensemble_scores(tables) if tables.has("model_scores") else None
    )
    return archive.compute_top_risk_contributions(tables, model, scores, n_payments)


def explain_top_risks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    n_payments: int = N_EXPLAINED,
) -> DataFrame:
    """Compute the saved boosted model's feature contributions for the riskiest archived payments (default 200)."""
    tables = Tables(spark, data_dir)
    model = load_saved_model(tables, ModelKind.BOOSTED, model_dir)
    explanations = build_explanation_table(
        _compute_top_risk_contributions(tables, model, n_payments), model.features
    )
    return Outputs(spark, out_dir).publish(outputs.EXPLANATIONS, explanations)


def top_risk_attribution(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n_payments: int = N_EXPLAINED,
) -> DataFrame:
    """Summarize feature attributions of the riskiest archived payments (default 200) for the supervisory report."""
    tables = Tables(spark, data_dir)
    model = load_saved_model(tables, ModelKind.BOOSTED, model_dir)
    return summarize_attributions(
        _compute_top_risk_contributions(tables, model, n_payments), model.features
    )


def global_attribution(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarize the saved boosted model's feature attributions across all archived payments."""
    tables = Tables(spark, data_dir)
    model = load_saved_model(tables, ModelKind.BOOSTED, model_dir)
    return summarize_attributions(
        with_contributions(build_features(tables.read("audit_archive")), model),
        model.features,
    )


def signed_contributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the feature value and signed per-class SHAP values for each archived payment and feature."""
    tables = Tables(spark, data_dir)
    model = load_saved_model(tables, ModelKind.BOOSTED, model_dir)
    shap_cols = dict(
        zip(CLASSES, ("shap_normal", "shap_str", "shap_suspicious"), strict=True)
    )
    per_feature = arrays_zip(
        lit(list(model.features)).alias("feature"),
        feature_vector(model.features).alias("feature_value"),
        *[
            col(f"{class_name}.contributions").alias(shap_col)
            for class_name, shap_col in shap_cols.items()
        ],
    )
    is_top_risk = col("tx_id").isin(
        get_riskiest_payment_ids(
            archive.compute_ensemble_scores(tables), "ensemble_prob"
        )
    )
    explained = with_shapley_values(
        build_features(tables.read("audit_archive")), model, CLASSES
    )
    return explained.select(
        "tx_id", inline(per_feature), is_top_risk.alias("is_top_risk")
    )
