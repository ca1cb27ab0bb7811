"""Tests for model training, persistence, scoring and explanations."""

from dataclasses import replace
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.functions.verdicts import (
    CLASSES,
    PROBABILITY_COLUMNS,
    most_likely_class,
)
from ledgerwatch.ml.features import FEATURES, SCORED_FEATURES
from ledgerwatch.ml.isolation import average_path_length, fit_and_score_anomalies
from ledgerwatch.ml.model import ModelKind, TreeModel
from ledgerwatch.plans import cases, scoring
from ledgerwatch.plans.catalog import load_reference_sql
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables
from tests import made_up
from tests.compare import assert_same_rows, to_dicts, run_sql

FEATURE_COLUMNS = ("size", "shade", "noise", "constant")


@pytest.fixture(scope="module")
def examples(spark):
    """Return examples whose label depends on two features; a null `size` indicates the minority class."""
    rng = np.random.default_rng(0)
    size, shade, noise = rng.random((3, 7000))
    is_missing = rng.random(len(size)) < 0.05
    label = np.where(
        is_missing | (size < 0.05),
        CLASSES[1],
        np.where((size > 0.6) & (shade > 0.5), CLASSES[2], CLASSES[0]),
    )
    columns = {
        "size": np.where(is_missing, None, size),
        "shade": shade,
        "noise": noise,
        "constant": 1.0,
        "label": label,
    }
    examples_pdf = pd.DataFrame(columns).assign(
        tx_id=lambda pdf: "TX" + pdf.index.astype(str),
        is_test=lambda pdf: pdf.index >= 6000,
    )
    schema = "size double, shade double, noise double, constant double, label string, tx_id string, is_test boolean"
    return materialize(spark.createDataFrame(examples_pdf.values.tolist(), schema))


def predict_to_pandas(model, df):
    scored_df = model.with_probabilities(df.where("is_test")).withColumn(
        "predicted", most_likely_class()
    )
    return scored_df.orderBy("tx_id").toArrow().to_pandas()


def assert_learned(model, examples):
    scored_pdf = predict_to_pandas(model, examples)
    assert (scored_pdf.predicted == scored_pdf.label).groupby(
        scored_pdf.label
    ).mean().min() > 0.9
    assert scored_pdf[list(PROBABILITY_COLUMNS)].sum(
        axis=1
    ).to_numpy() == pytest.approx(1)
    importances = {row.feature: row.importance for row in model.importances().collect()}
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["constant"] == 0
        and importances["noise"] < 0.05
    )


def iter_splits(tree, node=0, depth=0):
    if tree.feature[node] >= 0:
        yield depth, tree.cover[node], tree.cover[tree.left[node]], tree.cover[
            tree.right[node]
        ]
        for child in (tree.left[node], tree.right[node]):
            yield from iter_splits(tree, child, depth + 1)


def test_rejects_missing_and_incompatible_models(spark, awkward_dir, folder):
    trees_df = Tables(spark, awkward_dir).read("model_trees")
    with pytest.raises(MissingInputError, match="no saved model"):
        TreeModel.load(folder)
    with pytest.raises(MissingInputError, match="never_saved"):
        TreeModel.from_table(trees_df, "never_saved", ModelKind.FOREST, FEATURES)
    with pytest.raises(InvalidInputError, match="det_score"):
        TreeModel.from_table(trees_df, "saved_boosted", ModelKind.BOOSTED, FEATURES)


def reference_path_lengths(points, sample, rng, depth=0):
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
    if depth == 8 or not len(splittable_features):
        return np.full(len(points), depth + average_path_length(np.array(len(sample))))
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    lengths = np.empty(len(points))
    for compare in (np.less_equal, np.greater):
        mask = compare(points[:, feature], threshold)
        lengths[mask] = reference_path_lengths(
            points[mask], sample[compare(sample[:, feature], threshold)], rng, depth + 1
        )
    return lengths


@pytest.mark.parametrize("n_rows", [1, 5])
def test_identical_rows_are_not_anomalous(spark, n_rows):
    df = spark.range(n_rows).selectExpr("STRING(id) AS tx_id", "DOUBLE(NULL) AS amount")
    for row in fit_and_score_anomalies(df, ["amount"]).collect():
        assert (row.raw_score, row.anom_score) == (pytest.approx(0.5), 0)


def expected_output(nodes, row, coalition, node_id=0):
    node = nodes[node_id]
    if node["feature"] is None:
        return node["outputs"][0]
    left = node["left_node"]
    right = node["right_node"]
    if node["feature"] in coalition:
        value = row[node["feature"]]
        return expected_output(
            nodes,
            row,
            coalition,
            left if value is None or value <= node["threshold"] else right,
        )
    return (
        sum(
            nodes[child]["cover"] * expected_output(nodes, row, coalition, child)
            for child in (left, right)
        )
        / node["cover"]
    )


def brute_force_shapley_values(trees, row):
    values = dict.fromkeys(SCORED_FEATURES, 0.0)
    for nodes in trees:
        features = {node["feature"] for node in nodes} - {None}
        coalitions = [
            frozenset(coalition)
            for size in range(len(features) + 1)
            for coalition in combinations(features, size)
        ]
        payoffs = {
            coalition: expected_output(nodes, row, coalition)
            for coalition in coalitions
        }
        for coalition in coalitions:
            for name in features - coalition:
                values[name] += (payoffs[coalition | {name}] - payoffs[coalition]) / (
                    len(features) * comb(len(features) - 1, len(coalition))
                )
    return {
        name: value if abs(value) >= 1e-9 else 0.0 for name, value in values.items()
    }


@pytest.fixture(scope="module")
def true_contributions(awkward_dir):
    trees = [
        row["nodes"]
        for row in run_sql(
            awkward_dir, "FROM model_trees WHERE class_name = 'STR_review'"
        )
    ]
    rows = run_sql(awkward_dir, load_reference_sql("archive_features"))
    return pd.DataFrame(
        [brute_force_shapley_values(trees, row) for row in rows],
        [row["tx_id"] for row in rows],
    )


def test_explanations_are_exact_shapley_values(spark, awkward_dir, true_contributions):
    top_risks = run_sql(
        awkward_dir,
        f"FROM ({load_reference_sql('ensemble_scores')}) ORDER BY ensemble_prob DESC, tx_id LIMIT 200",
    )
    abs_shap = true_contributions[
        true_contributions.index.isin([row["tx_id"] for row in top_risks])
    ].abs()
    expected = abs_shap.assign(
        top_feature=abs_shap.idxmax(axis=1), mean_abs_shap=abs_shap.mean(axis=1)
    ).reset_index(names="tx_id")
    assert_same_rows(
        to_dicts(scoring.explain_top_risks(spark, awkward_dir)),
        expected.to_dict("records"),
    )


def summarize_contributions(contributions):
    abs_shap = contributions.abs()
    n_top = (
        abs_shap.idxmax(axis=1).value_counts().reindex(SCORED_FEATURES, fill_value=0)
    )
    columns = {
        "mean_abs_shap": abs_shap.mean(),
        "max_abs_shap": abs_shap.max(),
        "n_raising": (contributions > 0).sum(),
        "n_top": n_top,
    }
    return pd.DataFrame(columns).reset_index(names="feature").to_dict("records")


def test_attribution_summaries(spark, awkward_dir, true_contributions):
    assert_same_rows(
        to_dicts(scoring.global_attribution(spark, awkward_dir)),
        summarize_contributions(true_contributions),
    )
    top_risks = run_sql(
        awkward_dir,
        f"FROM ({load_reference_sql('ensemble_scores')}) ORDER BY ensemble_prob DESC, tx_id LIMIT 30",
    )
    top_risk_shap = true_contributions[
        true_contributions.index.isin([row["tx_id"] for row in top_risks])
    ]
    assert_same_rows(
        to_dicts(scoring.top_risk_attribution(spark, awkward_dir, n_payments=30)),
        summarize_contributions(top_risk_shap),
    )


def test_signed_contributions_for_every_class(spark, awkward_dir):
    top_risks = run_sql(
        awkward_dir,
        f"FROM ({load_reference_sql('ensemble_scores')}) ORDER BY ensemble_prob DESC, tx_id LIMIT 200",
    )
    trees, expected = run_sql(awkward_dir, "FROM model_trees"), []
    for row in run_sql(awkward_dir, load_reference_sql("archive_features")):
        shap_by_class = [
            brute_force_shapley_values(
                [t["nodes"] for t in trees if t["class_name"] == name], row
            )
            for name in CLASSES
        ]
        is_top_risk = any(risk["tx_id"] == row["tx_id"] for risk in top_risks)
        expected += [
            (
                row["tx_id"],
                f,
                row[f],
                *[values[f] for values in shap_by_class],
                is_top_risk,
            )
            for f in SCORED_FEATURES
        ]
    actual = sorted(
        map(tuple, scoring.signed_contributions(spark, awkward_dir).collect())
    )
    assert actual == [pytest.approx(row, abs=1e-9) for row in sorted(expected)]


def test_payment_lookup_matches_reference_and_applies_filters(
    spark, awkward_dir, true_contributions
):
    expected = run_sql(
        awkward_dir,
        f"""SELECT tx_id, payer_id, ts, risk_tier, score, reasons, combined_score, final_flag,
                (SELECT max(prob_str) FROM model_scores WHERE tx_id = a.tx_id AND model_name = 'forest') AS prob_forest,
                model_prob AS prob_boosted, ensemble_prob, ensemble_pred, NULL AS top_feature,
                ARRAY(SELECT coalesce(flag, 'none') FROM review_flags WHERE tx_id = a.tx_id ORDER BY flag_id)
                    AS review_history
            FROM ({load_reference_sql("distinct_archive")}) a JOIN ({load_reference_sql("blended_risk")}) USING (tx_id)
            LEFT JOIN ({load_reference_sql("ensemble_scores")}) USING (tx_id)""",
    )
    expected = [
        {**row, "top_feature": true_contributions.loc[row["tx_id"]].abs().idxmax()}
        for row in expected
    ]
    assert_same_rows(to_dicts(cases.payment_lookup(spark, awkward_dir)), expected)

    tx_ids = [row["tx_id"] for row in expected[::2]]
    flags = ["Medium", "High-Risk"]
    tiers = ["low", ""]
    matching_rows = [
        row
        for row in expected[::2]
        if row["final_flag"] in flags and row["risk_tier"] in tiers
    ]
    assert_same_rows(
        to_dicts(
            cases.payment_lookup(spark, awkward_dir, [*tx_ids, "unknown"], flags, tiers)
        ),
        matching_rows,
    )
    assert (
        matching_rows
        and cases.payment_lookup(spark, awkward_dir, tx_ids=["unknown"]).isEmpty()
    )


def test_ranking_falls_back_to_model_predictions_without_ensemble_scores(
    spark, tmp_path
):
    tables = made_up.make_edge_case_tables()
    tables["model_scores"] = [
        row for row in tables["model_scores"] if row["model_name"] != "boosted"
    ]
    data_dir = made_up.write_tables(tmp_path, **tables)

    def predict_risk(row):
        margins = dict.fromkeys(CLASSES, 0)
        for tree in tables["model_trees"]:
            if tree["class_name"]:
                margins[tree["class_name"]] += expected_output(
                    nodes_by_tree_id[tree["tree_id"]], row, SCORED_FEATURES
                )
        return np.exp(margins["STR_review"]) / np.exp(list(margins.values())).sum()

    nodes_by_tree_id = {
        row["tree_id"]: row["nodes"] for row in run_sql(data_dir, "FROM model_trees")
    }
    ranked = sorted(
        (-predict_risk(row), row["tx_id"])
        for row in run_sql(data_dir, load_reference_sql("archive_features"))
    )
    ids_without_scores = {
        row.tx_id
        for row in scoring.explain_top_risks(spark, data_dir, n_payments=7).collect()
    }
    (tmp_path / "model_scores.parquet").unlink()
    ids_without_table = {
        row.tx_id
        for row in scoring.explain_top_risks(spark, data_dir, n_payments=7).collect()
    }
    assert ids_without_scores == ids_without_table == {tx_id for _, tx_id in ranked[:7]}
