"""Tests that catalog tables are queryable by name, join without a shuffle, and are replaced on rerun."""

import pytest

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.plans.risk_tables import attached_outcomes, risk_catalog_outcomes
from tests import made_up
from tests.made_up import NOON, make_payment

ARCHIVE = [
    make_payment(n, score=score, flag="STR")
    for n, score in enumerate([0, 0, 100, None, 250])
]
REVIEWS = [
    (0, "Low"),
    (0, "STR"),
    (1, "STR"),
    (1, None),
    (2, "STR"),
    (3, "Medium"),
    (9, "STR"),
]


def tables(data_dir, **risks_by_model):
    scores = [
        {
            "tx_id": f"TX{n:04d}",
            "model_name": model,
            "prob_normal": 1 - risk,
            "prob_str": risk,
            "prob_suspicious": 0.0,
        }
        for model, risks in risks_by_model.items()
        for n, risk in enumerate(risks)
    ]
    reviews = [
        {"flag_id": flag_id, "tx_id": f"TX{n:04d}", "flag": flag, "flagged_at": NOON}
        for flag_id, (n, flag) in enumerate(REVIEWS)
    ]
    return made_up.write_tables(
        data_dir,
        audit_archive=ARCHIVE * 2,
        review_flags=reviews,
        model_scores=scores * 2,
    )


def collect_outcomes(df):
    return [
        (row.prediction_source, row.ml_prob_str, row.outcome)
        for row in sorted(df.collect())
    ]


def test_outcomes_use_first_available_predictions_table(spark, tmp_path, capsys):
    out_dir = str(tmp_path / "it's out")
    first_run_df = risk_catalog_outcomes(
        spark,
        tables(tmp_path / "a", forest=[0.7, 0.65], boosted=[0.9] * 9),
        out_dir,
        "t1_",
    )
    risks = [0.7, 0.65, 0, 0, 0]
    outcomes = ["confirmed", "false_alarm", "missed", "cleared", "unreviewed"]
    assert collect_outcomes(first_run_df) == [
        ("forest", *row) for row in zip(risks, outcomes, strict=True)
    ]
    first_run_df.explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan and "Bucketed: true" in plan and "Exchange" not in plan
    )
    joined_df = spark.sql(
        "SELECT r.flag FROM t1_audit_records JOIN t1_latest_reviews r USING (tx_id) ORDER BY tx_id"
    )
    assert [row.flag for row in joined_df.collect()] == ["STR", None, "STR", "Medium"]

    rerun_outcomes = collect_outcomes(
        risk_catalog_outcomes(
            spark, tables(tmp_path / "b", boosted=[0.1], Forest=[1.0]), out_dir, "t1_"
        )
    )
    assert rerun_outcomes[0] == (
        "boosted",
        0.1,
        "missed",
    ) and not spark.catalog.tableExists("t1_forest_predictions")
    assert (
        len(spark.catalog.listTables(pattern="t1_*")) == 3
        and collect_outcomes(first_run_df)[0][0] == "forest"
    )
    assert collect_outcomes(attached_outcomes(spark, out_dir, "t2_")) == rerun_outcomes
    assert collect_outcomes(
        risk_catalog_outcomes(spark, tables(tmp_path / "c"), out_dir, "t1_")
    )[0] == ("none", 0, "missed")


def test_rejects_name_collisions_and_missing_tables(spark, tmp_path):
    spark.range(1).createTempView("t3_audit_records")
    with pytest.raises(InvalidInputError, match="another prefix"):
        risk_catalog_outcomes(spark, tables(tmp_path), prefix="t3_")
    with pytest.raises(MissingInputError):
        attached_outcomes(spark, str(tmp_path))
