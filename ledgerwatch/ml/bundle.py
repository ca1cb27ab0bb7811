"""A self-contained ``PipelineModel`` bundling payment rail encoding, scaling, class order, classifier and threshold.

Any Spark ML code can load it with ``PipelineModel.load`` and apply it to a DataFrame with the ``INPUT_COLUMNS``.
"""

from dataclasses import asdict

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from ledgerwatch.ml.features import SCORED_FEATURES
from ledgerwatch.ml.stages import (
    RailEncoder,
    Standardizer,
    ThresholdTuner,
    TreeClassifier,
)
from ledgerwatch.ml.training import MAX_ROWS, Settings
from ledgerwatch.sources.outputs import Outputs

BUNDLE_NAME = "model_bundle"

# The bundle fits its own payment rail encoding, which replaces the three fixed indicator columns.
NUMERIC_FEATURES = tuple(name for name in SCORED_FEATURES if not name.startswith("ps_"))
INPUT_COLUMNS = (*NUMERIC_FEATURES, "payment_system")


def build_classifier_pipeline(settings: Settings, max_rows: int = MAX_ROWS) -> Pipeline:
    """Build the unfitted pipeline that outputs class probabilities. It also works with Spark's ``CrossValidator``."""
    classifier = TreeClassifier(settings=asdict(settings), max_rows=max_rows)
    return Pipeline(
        stages=[
            RailEncoder(),
            Standardizer(features=list(NUMERIC_FEATURES)),
            classifier,
        ]
    )


def fit_bundle(
    train_df: DataFrame,
    tuning_df: DataFrame,
    settings: Settings,
    max_rows: int = MAX_ROWS,
) -> PipelineModel:
    """Fit the pipeline on ``train_df`` and the threshold on ``tuning_df``. Both must be materialized and labelled."""
    fitted = build_classifier_pipeline(settings, max_rows).fit(train_df)
    return PipelineModel(
        [*fitted.stages, ThresholdTuner().fit(fitted.transform(tuning_df))]
    )


def save_bundle(bundle: PipelineModel, outputs: Outputs) -> None:
    """Save a bundle as the ``model_bundle`` output."""
    with outputs.replacing(BUNDLE_NAME) as staging:
        bundle.save(staging.path)


def load_bundle(outputs: Outputs) -> PipelineModel:
    """Load the bundle from an output folder."""
    return PipelineModel.load(outputs.require(BUNDLE_NAME).path)
