"""Helpers for loading and publishing models and explaining stored runs."""

from pyspark.sql import DataFrame

from ledgerwatch import schemas
from ledgerwatch.functions.verdicts import STR_REVIEW
from ledgerwatch.ml.attribution import (
    build_explanation_table,
    get_riskiest_payment_ids,
    with_contributions,
)
from ledgerwatch.ml.features import FEATURES, SCORED_FEATURES
from ledgerwatch.ml.model import ModelKind, TreeModel
from ledgerwatch.sources import outputs
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables

# Model name in the ``model_trees`` table and feature list for each model kind.
_SAVED_MODEL_SPECS = {
    ModelKind.FOREST: ("saved_forest", FEATURES),
    ModelKind.BOOSTED: ("saved_boosted", SCORED_FEATURES),
    ModelKind.ISOLATION: ("saved_isolation", FEATURES),
}


def load_saved_model(
    tables: Tables, kind: ModelKind, model_dir: str | None = None
) -> TreeModel:
    """Load the model from ``model_dir`` if given, otherwise load the model of this kind from ``model_trees``."""
    if model_dir:
        return TreeModel.load(Location(tables.spark, model_dir))
    name, features = _SAVED_MODEL_SPECS[kind]
    return TreeModel.from_table(tables.read("model_trees"), name, kind, features)


def publish_model(model: TreeModel, out: Outputs) -> TreeModel:
    """Save a model and return the reloaded copy, so that downstream scoring uses the persisted model."""
    with out.replacing(outputs.MODEL) as staging_dir:
        model.save(staging_dir)
    return TreeModel.load(out.require(outputs.MODEL))


def read_stored_score(out: Outputs, name: str, score_col: str) -> DataFrame:
    """Read ``tx_id`` and one score column from a run's CSV output, ignoring any other columns."""
    return out.read_as_text(name).selectExpr(
        "tx_id", f"DOUBLE({score_col}) AS {score_col}"
    )


def explain_stored_run(out: Outputs) -> tuple[TreeModel, DataFrame]:
    """Write explanations for a run's riskiest payments, using its stored model, examples and scores.

    Payments are ranked by ensemble score, falling back to the run's predictions if it has no ensemble scores.
    """
    model = TreeModel.load(out.folder / outputs.MODEL)
    score_cols = {
        outputs.ENSEMBLE_SCORES: "ensemble_prob",
        outputs.PREDICTIONS: "ml_prob_str",
    }
    source = out.first_available(list(score_cols))
    top_ids = get_riskiest_payment_ids(
        read_stored_score(out, source, score_cols[source]), score_cols[source]
    )
    examples = out.read(outputs.EXAMPLES, schemas.EXAMPLES).select(
        "tx_id", *model.features
    )
    explained = materialize(
        with_contributions(
            examples.filter(examples["tx_id"].isin(top_ids)), model, STR_REVIEW
        )
    )
    out.write(outputs.EXPLANATIONS, build_explanation_table(explained, model.features))
    return model, explained
