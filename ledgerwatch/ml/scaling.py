"""Standardization and one-hot encoding, fitted on training data and reused unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, expr, lit

from ledgerwatch.ml.features import DEFAULT_RAIL
from ledgerwatch.operators.running import with_position
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation. The mean is None for a feature with no non-null values."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @staticmethod
    def aggregates(features: Sequence[str]) -> list[Column]:
        """Return the aggregates for ``from_row``. A constant feature gets its exact value as mean and a stddev of 1."""
        template = "struct(IF(min({0}) < max({0}), avg({0}), min({0})), IF(min({0}) < max({0}), stddev_pop({0}), 1))"
        return [expr(template.format(name)).alias(name) for name in features]

    @classmethod
    def from_row(cls, row: Row, features: Sequence[str]) -> Scaler:
        """Build a scaler from a row of ``aggregates`` results."""
        return cls(
            {name: row[name][0] for name in features},
            {name: row[name][1] or 1.0 for name in features},
        )

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler on the non-null training values."""
        return cls.from_row(train_df.agg(*cls.aggregates(features)).first(), features)

    def scaled(self, feature: str) -> Column:
        """Return the feature's z-score."""
        if self.means[feature] is None:
            return expr("DOUBLE(NULL)")
        return expr(
            f"({feature} - DOUBLE('{self.means[feature]}')) / DOUBLE('{self.deviations[feature]}')"
        )


def payment_rail() -> Column:
    """Return the raw ``payment_system`` as ``rail``, replacing nulls with ``DEFAULT_RAIL``."""
    return coalesce("payment_system", lit(DEFAULT_RAIL)).alias("rail")


def fit_rail_index(records: DataFrame) -> DataFrame:
    """Return the distinct ``rail`` values with a zero-based ``rail_index`` in code point order."""
    rails = materialize(records.select(payment_rail()).distinct())
    indexed = with_position(rails, SliceBoundaries.sample(rails, [], ["rail"]))
    return indexed.selectExpr("rail", "INT(position - 1) AS rail_index")


def with_rail_encoding(payments: DataFrame, rails: DataFrame) -> DataFrame:
    """Add ``rail``, ``rail_index`` and ``one_hot``. An unseen rail gets a null index and an all-zero vector."""
    one_hot_sql = f"transform(array_repeat(0, {rails.count()}), (zero, index) -> INT(index <=> rail_index))"
    indexed = payments.withColumn("rail", payment_rail()).join(rails, "rail", "left")
    return indexed.withColumn("one_hot", expr(one_hot_sql))
