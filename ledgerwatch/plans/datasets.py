"""Training data preparation: features, labels, splits, scaling and class balancing."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerwatch.functions.columns import zero_below_noise_floor
from ledgerwatch.functions.verdicts import NORMAL
from ledgerwatch.ml import SEED, balancing
from ledgerwatch.ml.features import (
    DEFAULT_AS_OF,
    FEATURES,
    SCORED_FEATURES,
    build_features,
    feature_vector,
    build_screened_features,
)
from ledgerwatch.ml.labels import with_label_codes_and_weights, with_labels
from ledgerwatch.ml.scaling import Scaler, fit_rail_index, with_rail_encoding
from ledgerwatch.ml.splits import (
    temporal_test_condition,
    with_folds,
    with_stratified_split,
)
from ledgerwatch.operators.neighbours import with_neighbours
from ledgerwatch.plans.archive import get_archive_labels
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables

_SPLIT_EXPR = "IF(is_test, 'test', 'train') AS split"


def current_features(tables: Tables, as_of: datetime) -> DataFrame:
    """Return ``tx_id``, ``ts`` and the eleven features for every current payment."""
    return build_features(
        tables.read("payments"), tables.read("payer_profiles"), as_of
    ).drop("det_score")


def current_scored_features(
    tables: Tables, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Return current payment features, the screening score as a twelfth, and any screening columns in ``keep``."""
    profiles = tables.read("payer_profiles")
    watchlist = tables.read("watchlist")
    return build_screened_features(
        tables.read("payments"), profiles, watchlist, as_of, keep
    )


def _get_archive_training_rows(tables: Tables) -> DataFrame:
    """Return the archive's training split in the class balancing schema, dropping rows with missing features."""
    archive = tables.read("audit_archive")
    features = build_features(
        archive.filter(~temporal_test_condition(archive)), keep=["flag"]
    ).dropna(subset=SCORED_FEATURES)
    labelled = with_labels(features, tables.read("review_flags"), fallback_flag="flag")
    vectors = labelled.withColumn("features", feature_vector(SCORED_FEATURES))
    return materialize(
        vectors.selectExpr("0 AS fold", "tx_id AS id", "label", "features")
    )


def _explode_neighbours(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "id", "label", "posexplode(neighbours) AS (place, neighbour)"
    ).selectExpr(
        "id AS tx_id",
        "label",
        "place + 1 AS neighbour_rank",
        "neighbour.id AS neighbour_tx_id",
        "neighbour.distance",
    )


def payment_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the eleven model features of every current payment from its fields, its payer's profile and its history."""
    return current_features(Tables(spark, data_dir), as_of).drop("ts")


def archive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve model features from audit records, using defaults for missing fields."""
    return build_features(Tables(spark, data_dir).read("audit_archive")).drop("ts")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each audit record from its latest review or else its own flag, and add label codes and class weights."""
    encoded = with_label_codes_and_weights(
        materialize(get_archive_labels(Tables(spark, data_dir)))
    )
    return encoded.select(
        "tx_id", "label", "label_code", "label_source", "class_weight"
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments at an exact chronological cutoff into an older training set and a newer test set."""
    payments = Tables(spark, data_dir).read("payments", "tx_id", "ts")
    split_payments = payments.dropDuplicates(["tx_id"]).withColumn(
        "is_test", temporal_test_condition(payments)
    )
    return split_payments.selectExpr("tx_id", "ts", _SPLIT_EXPR)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels in the training and test splits to reveal class imbalance and label shift."""
    labelled = with_labels(
        temporal_split(spark, data_dir), Tables(spark, data_dir).read("review_flags")
    )
    counts = labelled.groupBy("split", "label").agg(expr("count(*) AS n_payments"))
    return counts.withColumn(
        "share", expr("n_payments / sum(n_payments) OVER (PARTITION BY split)")
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Create a reproducible random 80/20 split that preserves class proportions."""
    tables = Tables(spark, data_dir)
    labelled = materialize(
        with_labels(tables.distinct("payments"), tables.read("review_flags"))
    )
    return with_stratified_split(labelled, seed).selectExpr(
        "tx_id", "label", _SPLIT_EXPR
    )


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign training rows to four shuffled, stratified cross-validation folds."""
    tables = Tables(spark, data_dir)
    payments = tables.read("payments", "tx_id", "ts")
    train_ids = (
        payments.filter(~temporal_test_condition(payments)).select("tx_id").distinct()
    )
    labelled = materialize(with_labels(train_ids, tables.read("review_flags")))
    return with_folds(labelled, seed).select("tx_id", "label", "fold")


def standardized_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale archive features to zero mean and unit variance using training split statistics, and save the scaler."""
    archive = Tables(spark, data_dir).read("audit_archive")
    features = materialize(
        build_features(archive).withColumn("is_test", temporal_test_condition(archive))
    )
    scaler = Scaler.fit(features.filter("NOT is_test"), SCORED_FEATURES)
    Outputs(spark, out_dir).write_text(
        "scaler.json", json.dumps(asdict(scaler), indent=2)
    )
    return features.select(
        "tx_id",
        "is_test",
        *[
            zero_below_noise_floor(scaler.scaled(name)).alias(name)
            for name in SCORED_FEATURES
        ]
    )


def rail_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a payment rail index on the archive, and one-hot encode current payments with that fixed index."""
    tables = Tables(spark, data_dir)
    rail_index = Outputs(spark, out_dir).publish(
        "rails.parquet", fit_rail_index(tables.read("audit_archive"))
    )
    encoded = with_rail_encoding(
        tables.distinct("payments", "payment_system"), rail_index
    )
    return encoded.select("tx_id", "rail", "rail_index", "one_hot")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest same-class neighbours of every minority-class training row."""
    return _explode_neighbours(
        balancing.minority_neighbours(
            _get_archive_training_rows(Tables(spark, data_dir))
        )
    )


def approx_minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    reach: float = 0.5,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find five approximate nearest same-class neighbours of every flagged payment, probing only the closest cells."""
    tables = Tables(spark, data_dir)
    labelled = with_labels(
        current_features(tables, as_of).dropna(), tables.read("review_flags")
    )
    flagged = labelled.filter(col("label") != NORMAL).withColumn(
        "features", feature_vector(FEATURES)
    )
    points = materialize(
        flagged.selectExpr("label AS space", "tx_id AS id", "label", "features")
    )
    return _explode_neighbours(
        with_neighbours(points, balancing.OVERSAMPLING_NEIGHBOURS, reach=reach)
    )


def minority_oversampling(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Interpolate synthetic minority rows between neighbours (SMOTE) until every class matches the majority size."""
    return balancing.synthetic_rows(
        _get_archive_training_rows(Tables(spark, data_dir)), seed
    ).selectExpr(
        "label",
        "sample_no",
        "base_id AS base_tx_id",
        "neighbour_id AS neighbour_tx_id",
        "gap",
        "features",
    )


def neighbour_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark training rows as noisy unless their three nearest neighbours all share their class (ENN cleaning)."""
    agreement = balancing.with_agreement(
        _get_archive_training_rows(Tables(spark, data_dir))
    )
    return agreement.selectExpr("id AS tx_id", "label", "n_agree", "kept")


def balanced_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Oversample the minority classes, mark noisy rows by neighbour agreement, and write the rest for training."""
    resampled = balancing.balance(
        _get_archive_training_rows(Tables(spark, data_dir)), seed
    )
    resampled = materialize(
        resampled.select("row_id", "is_synthetic", "label", "features", "kept")
    )
    Outputs(spark, out_dir).write(
        "training_set.parquet", resampled.filter("kept").drop("kept")
    )
    return resampled
