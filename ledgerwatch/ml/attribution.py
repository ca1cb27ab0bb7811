"""Exact Shapley values (per-feature contributions) for a tree model's output.

When a feature is excluded, a row follows both branches of its splits, weighted by their cover. The probability of
reaching a leaf is then a product over the features on its path: 1 or 0 for an included feature, and the cover fraction
``z`` for an excluded one. The Shapley value of such a product is the integral of a polynomial, which Gauss-Legendre
quadrature computes exactly, so no feature subsets are enumerated.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, get, struct, transform

from ledgerwatch.functions.columns import zero_below_noise_floor, argmax_name
from ledgerwatch.functions.verdicts import CLASSES
from ledgerwatch.ml.model import ModelKind, TreeModel
from ledgerwatch.ml.trees import TreeBatch

N_EXPLAINED = 200

# Number of (row, leaf) pairs evaluated per block, small enough to fit in the CPU cache.
_BLOCK_SIZE = 16_384


def _extract_leaf_paths(
    batch: TreeBatch, roots: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves under ``roots`` and each path's lower bound, upper bound and cover fraction per feature."""
    path = np.tile([-np.inf, np.inf, 1.0], (len(roots), n_features, 1))
    leaves, paths = [], []
    for level in batch.levels(roots):
        is_leaf = batch.is_leaf[level]
        leaves.append(level[is_leaf])
        paths.append(path[is_leaf])
        parent = level[~is_leaf].repeat(2)
        path = path[~is_leaf].repeat(2, axis=0)
        child_idx = np.arange(len(parent))
        low, high, cover_fraction = path[child_idx, batch.feature[parent]].T
        path[child_idx, batch.feature[parent]] = np.column_stack(
            [
                np.where(child_idx % 2, np.maximum(low, batch.threshold[parent]), low),
                np.where(
                    child_idx % 2, high, np.minimum(high, batch.threshold[parent])
                ),
                cover_fraction
                * batch.cover[batch.children[parent, child_idx % 2]]
                / batch.cover[parent],
            ]
        )
    return np.concatenate(leaves), np.concatenate(paths)


def _make_explainer(
    batch: TreeBatch, output_idx: int, n_features: int, scale: float
) -> Callable[[np.ndarray], np.ndarray]:
    column = output_idx - batch.output
    adds_to_output = (column >= 0) & (column < batch.value.shape[1])
    roots = batch.roots[adds_to_output[batch.roots]]
    if not len(roots):
        return lambda rows: np.zeros((len(rows), n_features + 1))
    leaves, paths = _extract_leaf_paths(batch, roots, n_features)
    leaf_values = batch.value[leaves, column[leaves]] * scale

    on_path = np.isfinite(paths[:, :, :2]).any(axis=2)
    max_path_features = max(on_path.sum(axis=1).max(), 1)
    path_features = np.argsort(~on_path, axis=1, kind="stable")[:, :max_path_features]
    low, high, cover_fraction = np.take_along_axis(
        paths, path_features[:, :, None], axis=1
    ).transpose(2, 0, 1)[..., None]
    base_value = leaf_values @ paths[:, :, 2].prod(axis=1)
    quad_points, quad_weights = np.polynomial.legendre.leggauss(
        (max_path_features + 1) // 2
    )

    def explain(rows: np.ndarray) -> np.ndarray:
        by_feature = np.ascontiguousarray(
            np.where(np.isnan(rows), np.finfo(float).min, rows).T
        )
        contributions = np.zeros(by_feature.shape)
        leaves_per_block = max(_BLOCK_SIZE // len(rows), 1)
        for start in range(0, len(leaf_values), leaves_per_block):
            block = slice(start, start + leaves_per_block)
            feature_values = by_feature[path_features[block]]
            delta = (
                (feature_values > low[block]) & (feature_values <= high[block])
            ) - cover_fraction[block]
            integral = np.zeros(delta.shape)
            for point, weight in zip(
                (quad_points + 1) / 2, quad_weights / 2, strict=True
            ):
                factor = cover_fraction[block] + point * delta
                integral += (
                    factor.prod(axis=1, keepdims=True)
                    * (weight * leaf_values[block, None, None])
                    / factor
                )
            flat_indices = path_features[block, :, None] * len(rows) + np.arange(
                len(rows)
            )
            np.add.at(
                contributions.ravel(), flat_indices.ravel(), (delta * integral).ravel()
            )
        return np.column_stack([contributions.T, np.full(len(rows), base_value)])

    return explain


def with_shapley_values(
    df: DataFrame, model: TreeModel, classes: Sequence[str]
) -> DataFrame:
    """Add one struct column per class, named after it, with the signed ``contributions`` and the ``base_value``.

    Together they sum to the model output: the probability for a forest, or the margin for a boosted model. The base
    value is that output with every feature excluded.
    """
    width = len(model.features) + 1
    scale = 1 / max(model.n_trees, 1) if model.kind is ModelKind.FOREST else 1.0

    def make_batch_explainer(batch: TreeBatch) -> Callable[[np.ndarray], np.ndarray]:
        class_explainers = [
            _make_explainer(batch, CLASSES.index(name), width - 1, scale)
            for name in classes
        ]
        return lambda matrix: np.hstack(
            [explain(matrix) for explain in class_explainers]
        )

    def build_explanation(start: int) -> Column:
        contributions = transform(
            F.slice("_shapley", start + 1, width - 1),
            lambda value: zero_below_noise_floor(value),
        )
        return struct(
            contributions.alias("contributions"),
            get("_shapley", start + width - 1).alias("base_value"),
        )

    summed = model.sum_over_trees(
        df, "_shapley", width * len(classes), make_batch_explainer
    )
    return summed.withColumns(
        {name: build_explanation(index * width) for index, name in enumerate(classes)}
    ).drop("_shapley")


def with_contributions(
    df: DataFrame, model: TreeModel, class_name: str | None = None
) -> DataFrame:
    """Add ``contributions``, ``base_value`` and ``top_feature`` (by magnitude) for a class (default: risk class)."""
    target_class = class_name or model.risk_class
    explained = with_shapley_values(df, model, [target_class]).select(
        *df.columns, f"{target_class}.*"
    )
    magnitudes = F.expr("transform(contributions, value -> abs(value))")
    return explained.withColumn("top_feature", argmax_name(model.features, magnitudes))


def build_explanation_table(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Reshape the output of ``with_contributions`` for analysts, with one absolute-contribution column per feature."""
    abs_exprs = [f"abs(contributions[{index}])" for index in range(len(features))]
    return explained.selectExpr(
        "tx_id",
        *[f"{expr} AS {name}" for expr, name in zip(abs_exprs, features, strict=True)],
        "top_feature",
        f"({' + '.join(abs_exprs)}) / {len(features)} AS mean_abs_shap",
    )


def summarize_attributions(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Aggregate ``with_contributions`` output per feature: mean and max magnitude, positive and top-feature counts."""
    struct_exprs = [
        f"""struct('{name}' AS feature, avg(abs(contributions[{index}])) AS mean_abs_shap,
                   max(abs(contributions[{index}])) AS max_abs_shap, count_if(contributions[{index}] > 0) AS n_raising,
                   count_if(top_feature = '{name}') AS n_top)"""
        for index, name in enumerate(features)
    ]
    return explained.agg(
        F.expr(f"array({', '.join(struct_exprs)}) AS rows")
    ).selectExpr("inline(rows)")


def get_riskiest_payment_ids(
    scores: DataFrame, score_col: str, n_payments: int = N_EXPLAINED
) -> list[str]:
    """Return the ids of the top ``n_payments`` payments by ``score_col``, breaking ties by ascending id."""
    return [
        row.tx_id
        for row in scores.select("tx_id", score_col)
        .orderBy(desc(score_col), "tx_id")
        .take(n_payments)
    ]
