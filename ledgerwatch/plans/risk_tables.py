"""Publish audit records, latest reviews and predictions as catalog tables, and derive outcomes from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwatch.functions.columns import with_default_columns
from ledgerwatch.functions.verdicts import STR, STR_REVIEW
from ledgerwatch.ml.blending import with_blended_risk
from ledgerwatch.ml.labels import with_labels
from ledgerwatch.operators.ranking import get_latest_per_key
from ledgerwatch.sources.named_tables import NamedTables
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.tables import Tables

DEFAULT_PREFIX = "risk_"

# The models whose predictions are published, in order of preference.
MODELS = ("forest", "boosted")


def _publish_risk_tables(
    tables: Tables, catalog: NamedTables, n_buckets: int | None
) -> None:
    def read_predictions(model: str) -> DataFrame | None:
        scores = tables.read("model_scores", where=col("model_name") == model)
        return None if scores.isEmpty() else scores.dropDuplicates(["tx_id"])

    dfs_by_name = {
        "audit_records": tables.read("audit_archive").dropDuplicates(["tx_id"]),
        "latest_reviews": get_latest_per_key(
            tables.read("review_flags"), ["tx_id"], "flag_id"
        ),
        **{f"{model}_predictions": read_predictions(model) for model in MODELS},
    }
    catalog.publish(dfs_by_name, n_buckets)


def _compute_outcomes(catalog: NamedTables) -> DataFrame:
    """Classify each payment's outcome by comparing its blended flag with its latest review.

    The merge hints stop Spark from broadcasting a currently small table, as a bucketed merge join needs no shuffle.
    """
    source = next(
        (model for model in MODELS if catalog.exists(f"{model}_predictions")), "none"
    )
    df = with_labels(
        catalog.read("audit_records").hint("merge"),
        catalog.read("latest_reviews"),
        fallback_flag="flag",
    )
    if source != "none":
        predictions = catalog.read(f"{source}_predictions").selectExpr(
            "tx_id", "prob_str AS ml_prob_str"
        )
        df = df.join(predictions.hint("merge"), "tx_id", "left")
    outcome_expr = f"""CASE WHEN label_source = 'audit' THEN 'unreviewed'
                       WHEN final_flag = '{STR}' THEN IF(label = '{STR_REVIEW}', 'confirmed', 'false_alarm')
                       ELSE IF(label = '{STR_REVIEW}', 'missed', 'cleared') END AS outcome"""
    verdict_cols = (
        "label",
        "label_source",
        "ml_prob_str",
        "combined_score",
        "final_flag",
        outcome_expr,
    )
    blended = with_blended_risk(
        with_default_columns(df, {"ml_prob_str": "DOUBLE(NULL)"})
    )
    return blended.selectExpr(
        "tx_id", f"'{source}' AS prediction_source", *verdict_cols
    )


def risk_catalog_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    n_buckets: int | None = None,
) -> DataFrame:
    """Publish records, reviews and predictions as SQL tables, and identify the blend's false negatives and positives.

    The table names are ``prefix`` followed by ``audit_records``, ``latest_reviews``, ``forest_predictions`` or
    ``boosted_predictions``. Models without predictions get no table, and the blend uses the first available model.
    """
    catalog = NamedTables(Outputs(spark, out_dir), prefix)
    _publish_risk_tables(Tables(spark, data_dir), catalog, n_buckets)
    return _compute_outcomes(catalog)


def attached_outcomes(
    spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Register the tables that an earlier session published in ``tables_dir``, and compute outcomes from them."""
    catalog = NamedTables(Outputs(spark, tables_dir), prefix)
    catalog.attach()
    return _compute_outcomes(catalog)
