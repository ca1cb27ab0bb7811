"""Jobs that train a model bundle on the archive and score current payments using only the saved bundle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.ml.bundle import INPUT_COLUMNS, fit_bundle, load_bundle, save_bundle
from ledgerwatch.ml.features import DEFAULT_AS_OF, build_features
from ledgerwatch.ml.labels import with_labels
from ledgerwatch.ml.splits import temporal_test_condition
from ledgerwatch.ml.training import MAX_ROWS, ForestSettings, Settings
from ledgerwatch.plans.datasets import current_scored_features
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables

DEFAULT_SETTINGS = ForestSettings(n_trees=100, min_leaf=2, weigh_classes=True)

_PREDICTION_COLUMNS = (
    "rail_index",
    "scaled_amount",
    "ml_prob_str",
    "threshold",
    "predicted",
)


def train_model_bundle(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Fit a bundle on older archive records, tune its threshold on the newest 20%, save it, and score both splits."""
    tables = Tables(spark, data_dir)
    archive = tables.read("audit_archive")
    features = build_features(archive, keep=["payment_system", "flag"])
    labelled = with_labels(features, tables.read("review_flags"), fallback_flag="flag")
    dataset = materialize(
        labelled.select(
            "tx_id",
            "label",
            *INPUT_COLUMNS,
            temporal_test_condition(archive).alias("is_test")
        )
    )
    bundle = fit_bundle(
        dataset.filter("NOT is_test"), dataset.filter("is_test"), settings, max_rows
    )
    save_bundle(bundle, Outputs(spark, model_dir))
    return bundle.transform(dataset).selectExpr(
        "IF(is_test, 'test', 'train') AS slice", "tx_id", "label", *_PREDICTION_COLUMNS
    )


def score_with_bundle(
    spark: SparkSession, data_dir: str, model_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score current payments with the bundle saved in ``model_dir``, without refitting."""
    bundle = load_bundle(Outputs(spark, model_dir))
    features = current_scored_features(
        Tables(spark, data_dir), as_of, keep=["payment_system"]
    )
    return bundle.transform(features).selectExpr(
        "'new' AS slice", "tx_id", "STRING(NULL) AS label", *_PREDICTION_COLUMNS
    )


def model_bundle_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    max_rows: int = MAX_ROWS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit and save a self-contained model on archived records, then reload it to score current payments.

    ``slice`` distinguishes archived 'train' and 'test' records from 'new' payments, which never affect the model.
    """
    model_dir = Outputs(spark, out_dir).folder.path
    archive_predictions = train_model_bundle(
        spark, data_dir, model_dir, settings, max_rows
    )
    return archive_predictions.union(
        score_with_bundle(spark, data_dir, model_dir, as_of)
    )
