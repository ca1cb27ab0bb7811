"""Test jobs on small synthetic datasets against hand-calculated values or reference implementations."""

from collections import Counter, defaultdict, deque
from datetime import timedelta

import numpy as np
import pytest

from ledgerwatch.plans import (
    alerts,
    behaviour,
    cases,
    datasets,
    evaluation,
    networks,
    reporting,
    rule_runs,
    scoring,
)
from tests import made_up
from tests.made_up import MICROSECOND, NAN, NOON, make_payment

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        return sorted(
            map(tuple, job(spark, made_up.write_tables(tmp_path, **tables)).collect())
        )

    return run_job


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def make_scored_tables(model_name, *flags_and_probs):
    """Build archive and model score tables from (flag, prob_normal, prob_str, prob_suspicious) tuples."""
    prob_cols = ("prob_normal", "prob_str", "prob_suspicious")
    rows = [
        make_payment(
            n,
            flag=flag,
            model_name=model_name,
            **dict(zip(prob_cols, probs, strict=True)),
        )
        for n, (flag, *probs) in enumerate(flags_and_probs)
    ]
    return {"audit_archive": rows + rows[:1], "model_scores": rows + rows[-1:]}


# The second and third payments have identical probabilities, each tied between Normal and STR_review.
SCORED_TABLES = make_scored_tables(
    "forest",
    ("STR", 0.1, 0.9, 0.0),
    ("STR", 0.5, 0.5, 0.0),
    ("Low", 0.5, 0.5, 0.0),
    ("Medium", 0.1, 0.2, 0.7),
    ("Low", 0.3, 0.1, 0.6),
)
ALL_NORMAL_TABLES = make_scored_tables(
    "boosted", ("Low", 0.2, 0.3, 0.5), (None, 0.4, 0.1, 0.5)
)


def test_confusion_counts_break_ties_by_class_order(run):
    cells = {
        (actual[:2], pred[:2]): n
        for _, actual, pred, n in run(evaluation.confusion_counts, **SCORED_TABLES)
    }
    nonzero_cells = {
        ("No", "No"),
        ("No", "Su"),
        ("ST", "No"),
        ("ST", "ST"),
        ("Su", "Su"),
    }
    assert len(cells) == 9 and cells == {
        cell: int(cell in nonzero_cells) for cell in cells
    }


def test_class_metrics(run):
    assert [
        row[1:] for row in run(evaluation.class_metrics_report, **SCORED_TABLES)
    ] == approx_rows(
        ("Normal", 0.5, 0.5, 0.5, 2),
        ("STR_review", 1.0, 0.5, 2 / 3, 2),
        ("Suspicious", 0.5, 1.0, 2 / 3, 1),
        ("accuracy", 0.6, 0.6, 0.6, 5),
        ("macro avg", 2 / 3, 2 / 3, 11 / 18, 5),
        ("weighted avg", 0.7, 0.6, 0.6, 5),
    )


def test_pr_curve_handles_ties_and_no_positives(run):
    assert [
        row[1:] for row in run(evaluation.pr_curve, **SCORED_TABLES)
    ] == approx_rows(
        (1, 0.1, 5, 2, 0.4, 1),
        (2, 0.2, 4, 2, 0.5, 1),
        (3, 0.5, 3, 2, 2 / 3, 1),
        (4, 0.9, 1, 1, 1, 0.5),
        (5, None, 0, 0, 1, 0),
    )
    expected_no_positives = [
        (1, 0.1, 2, 0, 0, 1),
        (2, 0.3, 1, 0, 0, 1),
        (3, None, 0, 0, 1, 0),
    ]
    assert [
        row[1:] for row in run(evaluation.pr_curve, **ALL_NORMAL_TABLES)
    ] == expected_no_positives


def test_best_threshold_picks_lowest_on_f1_tie(run):
    assert run(evaluation.best_threshold_model, **SCORED_TABLES) == approx_rows(
        ("forest", 0.5, 2 / 3, 1, 0.8, True)
    )
    assert run(evaluation.best_threshold_model, **ALL_NORMAL_TABLES) == [
        ("boosted", 0.1, 0, 1, 0, True)
    ]


def test_auc_counts_ties_as_half_and_is_null_for_single_class(run):
    assert [
        row[1:] for row in run(evaluation.roc_auc_by_class, **SCORED_TABLES)
    ] == approx_rows(
        ("Normal", 2, 3, 4.5 / 6),
        ("STR_review", 2, 3, 5.5 / 6),
        ("Suspicious", 1, 4, 1),
        ("macro", None, None, 8 / 9),
    )
    assert [
        row[-1] for row in run(evaluation.roc_auc_by_class, **ALL_NORMAL_TABLES)
    ] == [None] * 4


def test_target_class_falls_back_to_most_probable_class(run):
    assert [
        row[1:] for row in run(evaluation.class_probability_profile, **SCORED_TABLES)
    ] == approx_rows(
        ("Normal", 0.3, 2, 0.4, False),
        ("STR_review", 0.44, 2, 0.4, True),
        ("Suspicious", 0.26, 1, 0.2, False),
    )
    assert [
        row[-1]
        for row in run(evaluation.class_probability_profile, **ALL_NORMAL_TABLES)
    ] == [False, False, True]


def test_arrival_order_velocity_matches_reference_queue(run, small_slices):
    payments = list(
        {row["tx_id"]: row for row in made_up.make_edge_case_payments()}.values()
    )
    queues, expected = defaultdict(deque), []
    for row in sorted(payments, key=lambda row: (row["received_at"], row["tx_id"])):
        queue = queues[row["payer_id"]]
        while queue and row["ts"] - queue[0] > 10 * MINUTE:
            queue.popleft()
        queue.append(row["ts"])
        payer_events = [
            (other["ts"], other["tx_id"])
            for other in payments
            if other["payer_id"] == row["payer_id"]
        ]
        event_time_count = sum(
            (row["ts"] - 10 * MINUTE, "") <= event <= (row["ts"], row["tx_id"])
            for event in payer_events
        )
        if (len(queue) >= 5) != (event_time_count >= 5):
            outcome = "missed" if event_time_count >= 5 else "spurious"
            expected.append(
                (row["tx_id"], row["payer_id"], len(queue), event_time_count, outcome)
            )
    assert {row[-1] for row in expected} == {"missed", "spurious"}
    assert run(
        alerts.arrival_order_velocity, payments=made_up.make_edge_case_payments()
    ) == sorted(expected)


def test_reversal_pairs_with_latest_matching_payment_within_ten_minutes(run):
    payments = [
        make_payment(0),
        make_payment(1, ts=NOON + MINUTE, status=None),
        make_payment(2, ts=NOON + 2 * MINUTE, amount=13.0),
    ]
    reversal_times = [NOON, NOON + 11 * MINUTE, NOON + 11 * MINUTE + MICROSECOND]
    payments += [
        make_payment(3 + n, ts=ts, status="reversed")
        for n, ts in enumerate(reversal_times)
    ]
    payments += [
        make_payment(6, amount=NAN),
        make_payment(7, amount=NAN, status="reversed"),
    ]
    assert run(alerts.quick_reversal_pairs, payments=payments) == [
        ("TX0003", "TX0000", "C1", "B1", 12.5, 0),
        ("TX0004", "TX0001", "C1", "B1", 12.5, 600_000_000),
    ]


def test_outliers_are_strictly_above_99th_percentile(run):
    payments = [make_payment(n, amount=float(n)) for n in range(1, 202)]
    payments += [
        make_payment(
            300 + n, amount=float(min(n, 98)), payer_id="C2", payment_system=None
        )
        for n in range(100)
    ]
    profiles = [{"customer_id": "C1", "risk_tier": "low"}]
    payments.append(make_payment(0, amount=NAN))
    assert run(
        behaviour.tier_amount_outliers, payments=payments, payer_profiles=profiles
    ) == [
        ("TX0200", "C1", "low", "UPI", 200, 199, 201),
        ("TX0201", "C1", "low", "UPI", 201, 199, 201),
    ]


def test_volume_spike_baseline_is_same_hour_of_previous_seven_days(run):
    timestamps = (
        [NOON] * 7
        + [NOON + 6 * DAY] * 7
        + [NOON + 7 * DAY + 59 * MINUTE] * 20
        + [NOON + 7 * DAY + HOUR]
    )
    payments = [
        *(make_payment(n, ts=ts) for n, ts in enumerate(timestamps)),
        make_payment(99, payment_system="NEFT"),
    ]
    assert run(behaviour.upi_volume_spikes, payments=payments) == [
        (NOON, 7, None, None, False),
        (NOON + 6 * DAY, 7, None, None, False),
        (NOON + 7 * DAY, 20, 2, 10, True),
        (NOON + 7 * DAY + HOUR, 1, 0, None, False),
    ]


def test_backtest_handles_more_than_1000_configs(run):
    def make_config(weight):
        rule = {
            "rule_name": "high_value",
            "params": [{"param": "weight", "setting": weight}],
        }
        return {
            "config_version": f"{weight:04d}",
            "rule_list": [rule] if weight % 10 == 0 else [],
        }

    def make_expected_row(weight):
        score = weight * (weight % 10 == 0)
        return (
            f"{weight:04d}",
            "High-Risk",
            ["Low", "Medium", "High-Risk", "STR"][min(score // 40, 3)],
            2,
            1,
            2 * score,
        )

    payments = [make_payment(0, amount=100_000.5), make_payment(1, amount=200_000.5)]
    actual = run(
        rule_runs.config_backtest,
        payments=payments,
        rule_configs=list(map(make_config, range(1001))),
    )
    assert actual == list(map(make_expected_row, range(1001)))


def test_young_account_alerts_require_age_under_90_days(run):
    account_ages = {"A": 90 * DAY, "B": 90 * DAY - MICROSECOND, "C": -HOUR}
    profiles = [
        {"customer_id": payer, "created_at": NOON - age}
        for payer, age in account_ages.items()
    ]
    payments = [
        make_payment(n, payer_id=payer, amount=10_000.0)
        for n, payer in enumerate("ABCD")
    ]
    actual = run(
        alerts.young_account_alerts,
        payments=[*payments, make_payment(9, payer_id="B")],
        payer_profiles=profiles,
    )
    assert [(row[0], row[4]) for row in actual] == [("TX0001", 89), ("TX0002", -1)]


def test_inactivity_gap_is_measured_before_first_payment_of_burst(run):
    inactivity_gaps = {
        "almost": 14 * DAY - MICROSECOND,
        "exactly": 14 * DAY,
        "longer": 14.9 * DAY,
    }
    payments = [make_payment(n, payer_id="new", ts=NOON + n * MINUTE) for n in range(3)]
    for payer, gap in inactivity_gaps.items():
        for offset in (-gap, 0 * DAY, MINUTE, 2 * MINUTE, DAY, DAY + MICROSECOND):
            payments.append(
                make_payment(len(payments), payer_id=payer, ts=NOON + offset)
            )
    expected = [
        (payer, NOON + offset, n, 1)
        for payer in ("exactly", "longer")
        for offset, n in ((2 * MINUTE, 3), (DAY, 4))
    ]
    assert [
        row[1:] for row in run(alerts.reactivation_bursts, payments=payments * 2)
    ] == expected


def test_dormancy_returns_list_each_reactivation_with_first_day_totals(run):
    days_and_amounts = [
        (0, 1.0),
        (90, 2.0),
        (90, NAN),
        (91, 4.0),
        (91.5, 8.0),
        (181, 16.0),
        (300, None),
    ]
    history = [
        make_payment(0, payment_id=9 - n, ts=NOON + days * DAY, amount=amount)
        for n, (days, amount) in enumerate(days_and_amounts)
    ]
    assert run(alerts.dormancy_returns, payment_history=history * 2) == [
        (3, "C1", NOON + 300 * DAY, 119, 1, None),
        (7, "C1", NOON + 90 * DAY, 90, 3, 6),
    ]


def test_alerts_at_most_one_day_apart_are_grouped_into_one_case(run):
    next_case_ts = NOON + 3 * DAY + MICROSECOND
    payments = [
        make_payment(n, ts=NOON + n * DAY, amount=100_000.5) for n in range(3)
    ] + [make_payment(3, ts=next_case_ts - HOUR)]
    payments += [
        make_payment(4, ts=next_case_ts, amount=100_000.0, payment_system="RTGS")
    ]
    payments += [make_payment(5, payer_id="C2", amount=100_001.0)]
    assert run(rule_runs.alert_case_queue, payments=payments * 2) == [
        (
            "TX0000",
            "C1",
            NOON,
            NOON + 2 * DAY,
            3,
            300_001.5,
            80,
            "High-Risk",
            ["high_value"],
            2,
        ),
        (
            "TX0004",
            "C1",
            next_case_ts,
            next_case_ts,
            1,
            100_000,
            125,
            "STR",
            ["high_value", "round_number", "rtgs_small"],
            1,
        ),
        ("TX0005", "C2", NOON, NOON, 1, 100_001, 80, "High-Risk", ["high_value"], 3),
    ]


def test_audit_history_paginates_by_50_rows_in_time_order(run):
    payments = [
        make_payment(n, ts=NOON - n * DAY, amount=100_000.0 if n == 0 else 1.5)
        for n in range(51)
    ]
    reasons = ["amount >= 100000.0", "round-number pattern multiple of 1000"]
    assert run(cases.audit_history_pages, payments=payments)[-2:] == [
        (50, 1, "TX0001", NOON - DAY, "C1", 0, "Low", [], [], []),
        (
            51,
            2,
            "TX0000",
            NOON,
            "C1",
            95,
            "High-Risk",
            ["high_value", "round_number"],
            [80, 15],
            reasons,
        ),
    ]


def test_pass_through_flows_match_outgoing_transfers_within_24_hours(run):
    outgoing = [
        (0 * DAY, "X", 1.0),
        (HOUR, "X", 2.0),
        (HOUR, "Y", 4.0),
        (13 * HOUR, "X", 8.0),
        (DAY, "Z", 16.0),
    ]
    outgoing += [(DAY + MICROSECOND, "W", 32.0), (HOUR, "B1", 64.0), (HOUR, "V", NAN)]
    payments = [
        make_payment(
            n,
            payer_id="B1",
            ts=NOON + offset,
            beneficiary_id=beneficiary,
            amount=amount,
        )
        for n, (offset, beneficiary, amount) in enumerate(outgoing)
    ]
    payments += [
        make_payment(10, amount=60.0),
        make_payment(11, ts=NOON + 14 * HOUR, amount=24.0),
        make_payment(12, status="blocked"),
    ]
    assert run(networks.pass_through_flows, payments=payments * 2) == [
        ("TX0010", NOON, "C1", "B1", 60, 4, 3, 30, 0.5, "TX0001", 3_600_000_000),
        (
            "TX0011",
            NOON + 14 * HOUR,
            "C1",
            "B1",
            24,
            2,
            2,
            48,
            2,
            "TX0004",
            36_000_000_000,
        ),
    ]


def test_network_risk_matches_linear_system_solution(run):
    tables = made_up.make_edge_case_tables()
    tables["payments"] += [
        make_payment(1000 + n, payer_id=f"L{n}", beneficiary_id=f"L{n + 1}")
        for n in range(25)
    ]
    tables["payments"] += [make_payment(2000, payer_id="L0", beneficiary_id="B7")]
    tables["payments"] += [make_payment(2001, payer_id="alone", amount=0.0)]
    flags = {row["tx_id"]: row["flag"] for row in tables["review_flags"]}
    str_indicators = defaultdict(list)
    edge_weights = Counter()
    for row in {row["tx_id"]: row for row in tables["payments"]}.values():
        endpoints = {row["payer_id"], row["beneficiary_id"]} - {None}
        for party in endpoints:
            str_indicators[party].append(flags.get(row["tx_id"]) == "STR")
        if len(endpoints) == 2 and (row["amount"] or 0) > 0:
            edge_weights[frozenset(endpoints)] += row["amount"]

    parties = sorted(str_indicators)
    base_risk = np.array(
        [
            1 if party in ("B7", "C9") else np.mean(str_indicators[party])
            for party in parties
        ]
    )
    adjacency = np.array(
        [[edge_weights[frozenset((a, b))] for b in parties] for a in parties], float
    )
    transitions = adjacency + np.diag(~adjacency.any(axis=1))
    expected_risk = np.linalg.solve(
        2 * np.eye(len(parties)) - transitions / transitions.sum(axis=1, keepdims=True),
        base_risk,
    )
    actual = run(networks.network_risk_scores, **tables)
    assert [row[:3] for row in actual] == approx_rows(
        *zip(parties, (adjacency > 0).sum(axis=1), base_risk, strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(
        expected_risk, rel=1e-4, abs=1e-9
    )


def test_payments_are_compared_to_payer_baseline(run):
    historical = [
        ("C1", amount) for amount in (10.0, 10.0, 30.0, 50.0, 0.0, -5.0, NAN, None)
    ] + [("C2", 7.0), ("C3", 0.0)]
    history = [
        {"payment_id": n, "ts": NOON, "payer_id": payer, "amount": x}
        for n, (payer, x) in enumerate(historical)
    ]
    current = [
        ("C1", 10.0),
        ("C1", 30.0),
        ("C1", 60.0),
        ("C1", -20.0),
        ("C1", NAN),
        ("C2", 7.0),
        ("C3", 1.0),
    ]
    payments = [
        make_payment(n, payer_id=payer, amount=amount)
        for n, (payer, amount) in enumerate(current)
    ]
    actual = run(
        behaviour.customer_baseline_comparison,
        payments=payments * 2,
        payment_history=history + history[:3],
    )
    assert [row[2:] for row in actual] == [
        (10, 4, 20, 0.5, 0),
        (30, 4, 20, 1.5, 0.5),
        (60, 4, 20, 3, 1),
        (-20, 4, 20, -1, 0),
        (None, 4, 20, None, None),
        (7, 1, 7, 1, 0),
        (1, 0, None, None, None),
    ]


def test_night_activity_is_compared_to_previous_days(run):
    hours = [0, 5.99, 6, 12, 36, 48 + 3, 48 + 23]
    payments = [
        make_payment(n, ts=NOON + (hour - 12) * HOUR) for n, hour in enumerate(hours)
    ]
    assert run(behaviour.night_activity_shift, payments=payments * 2) == approx_rows(
        ("C1", NOON.date(), 2, 4, 0, None, None),
        ("C1", (NOON + 2 * DAY).date(), 1, 2, 5, 0.4, 0.8),
    )


def test_switch_requires_both_device_and_ip_to_change(run):
    device_ip_pairs = [("a", "1"), ("b", "1"), (None, "9"), ("", "2"), ("a", "1")]
    payments = [
        make_payment(n, device_id=device, ip=ip)
        for n, (device, ip) in enumerate(device_ip_pairs)
    ]
    payments += [
        make_payment(8, payer_id="C2", device_id="b"),
        make_payment(9, payer_id="C3"),
    ]
    assert run(behaviour.device_ip_changes, payments=payments * 2) == [
        ("C1", 5, 3, 3, 1, 2),
        ("C2", 1, 1, 0, 1, 0),
        ("C3", 1, 0, 0, 0, 0),
    ]


TRANSFERS = [
    make_payment(
        n,
        payer_id=payer,
        beneficiary_id=beneficiary,
        amount=amount,
        payment_system="RTGS",
    )
    for n, (payer, beneficiary, amount) in enumerate(
        [
            ("C1", "B1", 5.0),
            ("C1", "B1", 200000.0),
            ("C1", "C1", NAN),
            ("C1", None, 1.0),
            ("C2", "B1", 2.0),
        ]
    )
]


def test_fan_in_and_fan_out(run):
    assert [
        row[1:] for row in run(networks.daily_fan_in_out, payments=TRANSFERS * 2)
    ] == [
        ("B1", 0, 0, 0, 3, 2, 200007),
        ("C1", 4, 2, 200006, 1, 1, 0),
        ("C2", 1, 1, 2, 0, 0, 0),
    ]


def test_rtgs_corridors(run):
    profiles = [{"customer_id": "C1", "risk_tier": "HIGH"}]
    assert run(
        networks.rtgs_corridors,
        payments=[*TRANSFERS * 2, make_payment(9)],
        payer_profiles=profiles,
    ) == approx_rows(
        ("C1", "B1", "HIGH", 2, 1, 200005.0, 200000.0, 2 / 3),
        ("C1", "C1", "HIGH", 1, 0, None, None, 1 / 3),
        ("C2", "B1", None, 1, 1, 2.0, 2.0, 1.0),
    )


def test_rule_agreement_with_reviews_and_model_scores(run):
    tables = make_scored_tables(
        "boosted", ("Low", 0.8, 0.2, 0.0), ("Low", 0.4, 0.6, 0.0)
    )
    tables["audit_archive"] = [
        make_payment(n, reasons=reasons)
        for n, reasons in enumerate([["a", "a", None], ["a", "b"], ["c"]])
    ]
    tx_flags = [
        ("TX0000", "Low"),
        ("TX0000", "STR"),
        ("TX0001", "STR"),
        ("TX0001", None),
    ]
    reviews = [
        {"flag_id": n, "tx_id": tx_id, "flag": flag}
        for n, (tx_id, flag) in enumerate(tx_flags)
    ]
    assert run(
        evaluation.rule_review_agreement, **tables, review_flags=reviews
    ) == approx_rows(
        ("a", 2, 2, 1, 0.5, 1, 0.4),
        ("b", 1, 1, 0, 0.0, 0, 0.6),
        ("c", 1, 0, 0, None, 1, None),
    )


# Without rule scores, the blended flags are STR, High-Risk, Low and Low. F1 is highest at threshold 0.4.
LAYERED_TABLES = make_scored_tables(
    "forest",
    ("STR", 0.3, 0.7, 0.0),
    ("STR", 0.6, 0.4, 0.0),
    (None, 0.2, 0.3, 0.5),
    (None, 0.9, 0.1, 0.0),
)


def test_escalation_funnel_thresholded_predictions_and_compliance_summary(run):
    assert run(reporting.escalation_funnel, **LAYERED_TABLES) == [
        ("STR", "STR_review", "STR", 1, 0.5),
        ("STR", "Suspicious", "High-Risk", 1, 0.5),
        ("none", "Normal", "Low", 2, 1),
    ]
    predictions = [
        row[3] for row in run(scoring.thresholded_predictions, **LAYERED_TABLES)
    ]
    assert predictions == ["STR_review", "STR_review", "Suspicious", "Normal"]
    counts_by_layer = {
        "final_flag": {"High-Risk": 1, "Low": 2, "STR": 1},
        "ml_pred_by_threshold": {"Normal": 1, "STR_review": 2, "Suspicious": 1},
        "rule_flag": {"STR": 2, "none": 2},
    }
    assert run(reporting.compliance_summary, **LAYERED_TABLES) == [
        (layer, label, n, 4, n / 4)
        for layer, counts in counts_by_layer.items()
        for label, n in counts.items()
    ]


def test_standardization_is_fit_on_training_split_only(run):
    amounts = [1.0, 5.0, NAN, 9.0, 3.0]
    archive = [
        make_payment(n, ts=NOON + n * DAY, amount=amount, score=n // 4)
        for n, amount in enumerate(amounts)
    ]
    assert [
        (row[1], row[2], row[-1])
        for row in run(datasets.standardized_features, audit_archive=archive * 2)
    ] == [(False, -1, 0), (False, 1, 0), (False, None, 0), (True, 3, 0), (True, 0, 1)]


def test_case_search_is_case_insensitive_and_deduplicates_results(run):
    archive = [
        make_payment(105, payer_id="C105", score=100),
        make_payment(2, payer_id="c000000102", score=100),
    ]
    actual = run(
        cases.case_search, audit_archive=[*archive * 2, make_payment(1050, score=99)]
    )
    assert [row[:2] for row in actual] == [
        (2, "TX0002"),
        (3, "TX0105"),
        (4, "TX0002"),
        (4, "TX0105"),
    ]
