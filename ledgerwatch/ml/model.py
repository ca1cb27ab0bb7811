"""Tree ensemble persistence and scoring.

Random forests, boosted models and isolation forests are all sums over trees, so they share one table schema and one
scoring path, regardless of where they were trained.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from enum import StrEnum
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    size,
    transform,
)

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.functions.arrays import matrix_to_list_array, list_array_to_matrix
from ledgerwatch.functions.verdicts import (
    CLASSES,
    PROBABILITY_COLUMNS,
    STR_REVIEW,
    SUSPICIOUS,
)
from ledgerwatch.ml.features import feature_vector
from ledgerwatch.ml.scaling import Scaler
from ledgerwatch.ml.trees import TREE_SCHEMA, TreeBatch
from ledgerwatch.session import broadcast_model
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.scratch import materialize

# Models with up to this many nodes (about 200 MB) are broadcast whole. Larger ones take one pass per batch of trees.
MAX_BROADCAST_NODES = 3_000_000

Evaluator = Callable[[TreeBatch], Callable[[np.ndarray], np.ndarray]]


class ModelKind(StrEnum):
    """The ensemble type, which determines how the summed tree outputs are interpreted."""

    FOREST = "forest"
    BOOSTED = "boosted"
    ONE_AGAINST_REST = "one_against_rest"
    ISOLATION = "isolation"


def _class_output_evaluator(batch: TreeBatch) -> Callable[[np.ndarray], np.ndarray]:
    return partial(batch.sum_of_leaves, n_outputs=len(CLASSES))


@dataclass(frozen=True)
class TreeModel:
    """A DataFrame of trees and its scoring metadata. ``classes`` lists those seen in training, in class order."""

    kind: ModelKind
    features: Sequence[str]
    trees: DataFrame
    classes: Sequence[str] = CLASSES
    scaler: Scaler | None = None
    threshold: float | None = None

    def save(self, model_dir: Location) -> None:
        """Write the trees as Parquet and the metadata (class order, feature order, scaler, threshold) as JSON."""
        self.trees.write.parquet((model_dir / "trees").path)
        metadata = {
            "kind": self.kind,
            "features": self.features,
            "output_order": CLASSES,
            "classes": self.classes,
            "scaler": self.scaler and asdict(self.scaler),
            "threshold": self.threshold,
        }
        (model_dir / "model.json").write_text(json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, model_dir: Location) -> TreeModel:
        """Load a model written by ``save``."""
        if not (model_dir / "model.json").exists():
            raise MissingInputError(f"no saved model at {model_dir}")
        metadata = json.loads((model_dir / "model.json").read_text())
        trees = model_dir.spark.read.schema(TREE_SCHEMA).parquet(
            (model_dir / "trees").path
        )
        features = tuple(metadata["features"])
        classes = tuple(metadata["classes"])
        scaler = metadata["scaler"] and Scaler(**metadata["scaler"])
        return cls(
            ModelKind(metadata["kind"]),
            features,
            trees,
            classes,
            scaler,
            metadata["threshold"],
        )

    @classmethod
    def from_table(
        cls, model_trees: DataFrame, name: str, kind: ModelKind, features: Sequence[str]
    ) -> TreeModel:
        """Load a model from a ``model_trees`` table. Boosted trees with an unknown class are dropped."""
        stored_trees = model_trees.filter(col("model_name") == name)
        known_features = lit(list(features))
        unknown_features = array_except(array_compact("nodes.feature"), known_features)
        n_trees, first_unknown = stored_trees.agg(
            count("*"), F.min(array_min(unknown_features))
        ).first()
        if not n_trees:
            raise MissingInputError(f"saved model {name} not found")
        if first_unknown is not None:
            raise InvalidInputError(
                f"saved model {name} uses the unknown feature {first_unknown!r}"
            )

        output = (
            array_position(lit(list(CLASSES)), col("class_name")) - 1
            if kind is ModelKind.BOOSTED
            else lit(0)
        )
        n_outputs = len(CLASSES) if kind is ModelKind.FOREST else 1
        feature = transform(
            "nodes.feature",
            lambda x: coalesce(array_position(known_features, x), lit(0)) - 1,
        )
        value_sql = f"IF(size(node.outputs) = {n_outputs}, node.outputs, array_repeat(0D, {n_outputs}))"
        trees = stored_trees.select(
            "tree_id",
            output.cast("int").alias("output"),
            feature.cast("array<int>").alias("feature"),
            expr("transform(nodes, node -> nvl(node.threshold, 0)) AS threshold"),
            expr("transform(nodes, node -> nvl(node.left_node, -1)) AS left"),
            expr("transform(nodes, node -> nvl(node.right_node, -1)) AS right"),
            expr("CAST(nodes.cover AS array<double>) AS cover"),
            expr("array_repeat(0D, size(nodes)) AS gain"),
            expr(f"flatten(transform(nodes, node -> {value_sql})) AS value"),
        )
        return cls(kind, features, trees.filter("output >= 0"))

    @cached_property
    def _tree_sizes(self) -> list[tuple[int, int]]:
        return sorted(self.trees.select("tree_id", size("feature")).collect())

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self._tree_sizes)

    def _batches(self) -> Iterator[TreeBatch]:
        tree_ids, sizes = np.array(self._tree_sizes, dtype=np.int64).reshape(-1, 2).T
        batch_indices = (np.cumsum(sizes) - 1) // MAX_BROADCAST_NODES
        for batch_index in np.unique(batch_indices):
            ids = tree_ids[batch_indices == batch_index]
            yield TreeBatch(
                self.trees.filter(f"tree_id BETWEEN {ids[0]} AND {ids[-1]}")
                .toArrow()
                .sort_by("tree_id")
            )

    def sum_over_trees(
        self, df: DataFrame, output_col: str, n_outputs: int, evaluator: Evaluator
    ) -> DataFrame:
        """Add ``output_col``, an array of ``n_outputs`` values summed over the model's trees.

        ``evaluator`` takes a batch of trees and returns a function from a feature matrix to that batch's partial sum.
        """
        vector = (
            array(*map(self.scaler.scaled, self.features))
            if self.scaler
            else feature_vector(self.features)
        )

        def score_batch(batch: TreeBatch) -> Column:
            broadcast_fn = broadcast_model(df.sparkSession, evaluator(batch))

            @arrow_udf("array<double>")
            def evaluate_trees(features: pa.Array) -> pa.Array:
                return matrix_to_list_array(
                    broadcast_fn.value(list_array_to_matrix(features))
                )

            return evaluate_trees(vector)

        result = None
        for batch in self._batches():
            if result is None:
                result = df.withColumn(output_col, score_batch(batch))
            else:
                result = materialize(result).withColumn("_share", score_batch(batch))
                result = result.withColumn(
                    output_col, expr(f"zip_with({output_col}, _share, (a, b) -> a + b)")
                ).drop("_share")
        return (
            df.withColumn(output_col, lit([0.0] * n_outputs))
            if result is None
            else result
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add the three class probabilities. A class not seen in training has probability 0.

        Also adds the raw ``outputs`` they derive from: summed class fractions for a forest, or margins for a boosted
        model.
        """
        outputs = {
            CLASSES.index(name): f"outputs[{CLASSES.index(name)}]"
            for name in self.classes
        }
        if len(outputs) == 1:
            numerators, denominator = dict.fromkeys(outputs, "1D"), "1D"
        elif self.kind is ModelKind.FOREST:
            numerators, denominator = outputs, str(self.n_trees)
        else:
            softmax = f"exp({{}} - greatest({', '.join(outputs.values())}))"
            link = softmax if self.kind is ModelKind.BOOSTED else "(1 / (1 + exp(-{})))"
            numerators = {
                index: link.format(margin) for index, margin in outputs.items()
            }
            denominator = " + ".join(numerators.values())
        probabilities = [
            f"least({numerators.get(index, '0D')} / ({denominator}), 1D)"
            for index in range(len(CLASSES))
        ]
        scored = self.sum_over_trees(
            df, "outputs", len(CLASSES), _class_output_evaluator
        )
        return scored.withColumns(
            dict(zip(PROBABILITY_COLUMNS, map(expr, probabilities), strict=True))
        )

    @property
    def risk_class(self) -> str:
        """The most severe class seen in training, whose probability is used as the risk score."""
        return next(
            (name for name in (STR_REVIEW, SUSPICIOUS) if name in self.classes),
            self.classes[0],
        )

    def with_risk(self, df: DataFrame) -> DataFrame:
        """Add the class probabilities and ``ml_prob_str``, the probability of ``risk_class``."""
        risk = col(PROBABILITY_COLUMNS[CLASSES.index(self.risk_class)])
        return (
            self.with_probabilities(df).drop("outputs").withColumn("ml_prob_str", risk)
        )

    def importances(self) -> DataFrame:
        """Return feature importances as fractions of the total split gain, ranked in descending order."""
        splits = self.trees.selectExpr("tree_id", "inline(arrays_zip(feature, gain))")
        gains = [
            expr(
                f"DOUBLE(nvl(sum(IF(feature = {index}, CAST(gain AS DECIMAL(28, 10)), 0)), 0))"
            ).alias(name)
            for index, name in enumerate(self.features)
        ]
        feature_gains = splits.agg(*gains).unpivot(
            [], list(self.features), "feature", "gain"
        )
        normalized = feature_gains.selectExpr(
            "feature", "nvl(try_divide(gain, sum(gain) OVER ()), 0) AS importance"
        )
        rank = row_number().over(Window.orderBy(desc("importance"), "feature"))
        return normalized.withColumn("importance_rank", rank)
