"""Exact, deterministic train/test splits that never sort a whole table or class in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, xxhash64

from ledgerwatch.functions.times import epoch_micros
from ledgerwatch.ml import SEED
from ledgerwatch.operators.running import get_row_at, with_position
from ledgerwatch.operators.slices import SliceBoundaries

N_FOLDS = 4


def training_size(n_rows: int) -> int:
    """Return the training set size: the oldest 80% of rows, or 70% if there are at most ten."""
    return n_rows * (8 if n_rows > 10 else 7) // 10


def temporal_test_condition(records: DataFrame) -> Column:
    """Return a predicate on ``ts`` and ``tx_id`` that selects the latest 20% of the distinct ``records``.

    Only the first test row is collected, so the split can be applied to any table without another shuffle.
    """
    keys = records.select(epoch_micros("ts").alias("at"), "tx_id")
    first_row = get_row_at(
        keys.distinct(),
        SliceBoundaries.sample(keys, [], ["at", "tx_id"]),
        lambda n: training_size(n) + 1,
    )
    if first_row is None:
        return lit(False)
    cutoff = struct(
        lit(first_row.at).cast("long").alias("at"), lit(first_row.tx_id).alias("tx_id")
    )
    return struct(epoch_micros("ts").alias("at"), "tx_id") >= cutoff


def _shuffle_within_label(df: DataFrame, seed: int) -> DataFrame:
    hashed = df.withColumn("_draw", xxhash64(lit(seed), "tx_id"))
    return with_position(
        hashed, SliceBoundaries.sample(hashed, ["label"], ["_draw", "tx_id"])
    )


def with_stratified_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``is_test`` for a random 20% of each ``label``, rounded to the nearest row. ``df`` should be materialized."""
    return _shuffle_within_label(df, seed).selectExpr(
        *df.columns, "position <= (n_rows + 2) DIV 5 AS is_test"
    )


def with_folds(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``fold``, assigned round-robin in random order within each ``label``. ``df`` should be materialized."""
    return _shuffle_within_label(df, seed).selectExpr(
        *df.columns, f"INT((position - 1) % {N_FOLDS}) AS fold"
    )
