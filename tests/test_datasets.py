"""Tests for feature engineering, train/test splits, encodings, cardinality estimates and drift scores."""

import random
from datetime import date, datetime, timedelta

import pytest

from ledgerwatch.ml.features import build_features
from ledgerwatch.plans import behaviour, datasets, networks
from tests import made_up


@pytest.fixture(scope="module")
def reshuffled_dir(spark, tmp_path_factory):
    tables = made_up.make_edge_case_tables()
    tables["payments"] = tables["payments"][::-1] + tables["payments"][::3]
    return made_up.write_tables(tmp_path_factory.mktemp("reshuffled"), **tables)


def test_missing_columns_use_same_defaults_as_nulls(spark):
    minimal_df = spark.createDataFrame(
        [(made_up.NOON, "C1", 2000.0)] * 2,
        "ts timestamp_ntz, payer_id string, amount double",
    )
    rows = build_features(minimal_df).orderBy("tx_id").collect()
    assert {
        (row.is_kyc, row.ps_upi, row.days_dormant, row.det_score) for row in rows
    } == {(0, 1, 999, 0)}
    assert [row.velocity_10m for row in rows] == [1, 2]


def test_dormancy_is_relative_to_as_of_time(spark, tmp_path):
    profile = {"customer_id": "C1", "last_active": datetime(2025, 1, 1, 12)}
    data_dir = made_up.write_tables(
        tmp_path, payments=[made_up.make_payment(1)], payer_profiles=[profile]
    )
    assert (
        datasets.payment_features(spark, data_dir, as_of=datetime(2025, 1, 1))
        .first()
        .days_dormant
        == -1
    )


@pytest.mark.parametrize(("n_rows", "n_training"), [(1, 0), (10, 7), (11, 8)])
def test_temporal_split_sizes(spark, tmp_path, n_rows, n_training):
    data_dir = made_up.write_tables(
        tmp_path, payments=[made_up.make_payment(n) for n in range(n_rows)]
    )
    splits = [
        row.split
        for row in datasets.temporal_split(spark, data_dir).orderBy("tx_id").collect()
    ]
    assert splits == ["train"] * n_training + ["test"] * (n_rows - n_training)


def test_rail_encoding_uses_categories_from_archive(spark, tmp_path):
    archive = [
        made_up.make_payment(n, payment_system=rail)
        for n, rail in enumerate(["upi", None, "", "RTGS "])
    ]
    payments = [
        made_up.make_payment(n, payment_system=rail)
        for n, rail in enumerate([None, "upi", "WALLET", ""])
    ]
    data_dir = made_up.write_tables(
        tmp_path, audit_archive=archive, payments=payments * 2
    )
    assert [
        tuple(row)[1:]
        for row in datasets.rail_encoding(spark, data_dir).orderBy("tx_id").collect()
    ] == [
        ("UPI", 2, [0, 0, 1, 0]),
        ("upi", 3, [0, 0, 0, 1]),
        ("WALLET", None, [0, 0, 0, 0]),
        ("", 0, [1, 0, 0, 0]),
    ]


def test_counterparty_estimates_merge_over_any_date_range(spark, tmp_path):
    def make_dated_payment(n):
        return made_up.make_payment(
            n,
            ts=made_up.NOON + timedelta(days=n // 15_000),
            beneficiary_id=f"B{n % 25_000}",
        )

    payments = [make_dated_payment(n) for n in range(45_000)] + [
        made_up.make_payment(-1, payer_id="C2", beneficiary_id="")
    ] * 2
    data_dir = made_up.write_tables(
        tmp_path, payments=[*payments, made_up.make_payment(-2, beneficiary_id=None)]
    )
    totals = {
        row[:2]: row[2:]
        for row in networks.approx_counterparties(spark, data_dir, data_dir).collect()
    }
    assert totals["C1", "out"] == (45_000, pytest.approx(25_000, rel=0.05))
    assert (totals["C2", "out"], totals["", "in"], totals["B7", "in"], len(totals)) == (
        (1, 1),
        (1, 1),
        (2, 1),
        25_003,
    )

    summaries_df = spark.read.parquet(
        f"{data_dir}/counterparty_summaries.parquet"
    ).filter("party_id = 'C1'")
    daily_estimate = networks.estimate_counterparties(
        summaries_df, date(2025, 3, 11), date(2025, 3, 11)
    ).first()
    assert daily_estimate[2:] == (15_000, pytest.approx(15_000, rel=0.05))


def test_drift_is_high_for_unseen_states_and_transitions(spark, tmp_path):
    rng = random.Random(1)
    small = {"amount": 50.0}
    large = {"amount": 50_000.0}
    huge = {"amount": 5e6, "payment_system": "RTGS"}
    patterns = {
        "steady": lambda day: [small, large][day % 2],
        "erratic": lambda day: rng.choice(
            [small, large, huge, {"amount": made_up.NAN, "payment_system": None}]
        ),
        "new kind": lambda day: huge if day >= 86 else small,
        "new order": lambda day: small if day >= 86 else [small, large][day % 2],
    }
    payment_fields = [
        {"payer_id": payer, "ts": made_up.NOON + timedelta(days=day), **pattern(day)}
        for payer, pattern in patterns.items()
        for day in range(100)
    ]
    payments = [
        made_up.make_payment(n, **fields)
        for n, fields in enumerate([*payment_fields, {"payer_id": "gone"}])
    ]
    result = behaviour.behaviour_drift_scores(
        spark, made_up.write_tables(tmp_path, payments=payments * 2)
    )
    scores = {row.payer_id: row for row in result.collect()}
    assert (
        scores["steady"].n_earlier,
        scores["steady"].n_recent,
        scores["gone"].drift_score,
    ) == (86, 14, None)
    assert max(abs(scores[payer].drift_score) for payer in ("steady", "erratic")) < 0.5
    assert min(scores[payer].drift_score for payer in ("new kind", "new order")) > 2
    assert scores["new kind"].oddest_transition == "UPI small day -> RTGS huge day"
