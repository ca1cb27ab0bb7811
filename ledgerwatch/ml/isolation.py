"""Isolation forest (Liu, Ting and Zhou, 2008): anomalous payments take fewer random splits to isolate."""

from collections.abc import Callable, Sequence
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerwatch.functions.arrays import list_array_to_matrix
from ledgerwatch.ml import SEED
from ledgerwatch.ml.blending import min_max_scale
from ledgerwatch.ml.features import feature_vector
from ledgerwatch.ml.model import ModelKind, TreeModel
from ledgerwatch.ml.trees import TREE_SCHEMA, TreeBatch, build_tree_columns
from ledgerwatch.sources.scratch import materialize, materialize_and_measure

N_TREES = 200
SAMPLE_ROWS = 256

_EULER_GAMMA = 0.5772156649


def average_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    n = np.maximum(n_rows, 2)
    return np.where(
        n_rows > 2, 2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n, n_rows - 1.0
    )


def _build_isolation_tree(candidates: pa.Table, seed: int) -> pa.Table:
    tree_id = candidates["tree_id"][0].as_py()
    rng = np.random.default_rng([seed, tree_id])
    sample = rng.permutation(
        list_array_to_matrix(candidates.sort_by("tx_id")["features"])
    )[:SAMPLE_ROWS]
    max_depth = ceil(log2(len(sample)))

    node_queue, node_records = [(sample, 0)], []
    for rows, depth in node_queue:
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            node_records.append((-1, 0.0, -1, -1, len(rows)))
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        fraction = rng.random()
        threshold = (1 - fraction) * low[feature] + fraction * high[feature]
        threshold = (
            threshold if low[feature] <= threshold < high[feature] else low[feature]
        )
        node_records.append(
            (feature, threshold, len(node_queue), len(node_queue) + 1, len(rows))
        )
        goes_left = rows[:, feature] <= threshold
        node_queue.extend([(rows[goes_left], depth + 1), (rows[~goes_left], depth + 1)])

    nodes = dict(
        zip(
            ("feature", "threshold", "left", "right", "cover"),
            np.array(node_records).T,
            strict=True,
        )
    )
    nodes.update(
        size=[len(node_records)],
        output=[0],
        gain=np.zeros(len(node_records)),
        value=np.zeros(len(node_records)),
    )
    return pa.table(build_tree_columns([nodes], tree_id))


def fit_isolation_forest(
    df: DataFrame, features: Sequence[str], n_trees: int = N_TREES, seed: int = SEED
) -> TreeModel:
    """Fit each tree on its own random sample of ``df``.

    ``df`` must be materialized, with a unique ``tx_id`` and no null features. A single pass oversamples each tree's
    rows by about 2x, so the shuffle size does not grow with the table.
    """
    trees_per_row = min(n_trees, 2 * SAMPLE_ROWS * n_trees / max(df.count(), 1))
    n_copies = ceil(trees_per_row)
    uniform_sql = (
        f"shiftrightunsigned(xxhash64({seed}, 'offer', tx_id), 11) / pow(2, 53)"
    )
    first_tree_sql = f"pmod(xxhash64({seed}, 'tree', tx_id), {n_trees})"
    trees = (
        df.filter(f"{uniform_sql} < {trees_per_row / n_copies}")
        .select(
            "tx_id",
            feature_vector(features).alias("features"),
            expr(f"explode(sequence(1, {n_copies})) AS copy"),
        )
        .selectExpr(
            "tx_id", "features", f"({first_tree_sql} + copy) % {n_trees} AS tree_id"
        )
        .repartition(
            min(df.sparkSession.sparkContext.defaultParallelism, n_trees), "tree_id"
        )
        .groupBy("tree_id")
        .applyInArrow(
            lambda candidates: _build_isolation_tree(candidates, seed), TREE_SCHEMA
        )
    )
    return TreeModel(ModelKind.ISOLATION, features, materialize(trees), classes=())


def _path_length_evaluator(batch: TreeBatch) -> Callable[[np.ndarray], np.ndarray]:
    batch.value = (batch.depth + average_path_length(batch.cover))[:, None]
    return lambda matrix: batch.sum_of_leaves(matrix, 1)


def with_anomaly_scores(df: DataFrame, forest: TreeModel) -> DataFrame:
    """Add ``mean_path``, ``raw_score`` and ``anom_score`` (the raw score min-max scaled to [0, 1])."""
    sample_size = forest.trees.agg(expr("nvl(max(cover[0]), 1)")).first()[0]
    expected_length = float(average_path_length(np.array(sample_size)))
    scored = (
        forest.sum_over_trees(df, "paths", 1, _path_length_evaluator)
        .withColumn("mean_path", expr(f"paths[0] / {max(forest.n_trees, 1)}"))
        .withColumn(
            "raw_score",
            expr(
                f"pow(2, -mean_path / {expected_length}D)"
                if expected_length
                else "0.5D"
            ),
        )
        .drop("paths")
    )
    scored, bounds = materialize_and_measure(
        scored, low=F.min("raw_score"), high=F.max("raw_score")
    )
    return scored.withColumn(
        "anom_score", min_max_scale("raw_score", bounds["low"], bounds["high"])
    )


def fit_and_score_anomalies(
    df: DataFrame, features: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Fit an isolation forest on a materialized ``df`` and score the same rows. Null features are filled with 0."""
    imputed = df.fillna(0, list(features))
    return with_anomaly_scores(
        imputed, fit_isolation_forest(imputed, features, seed=seed)
    )
