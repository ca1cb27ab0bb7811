"""Tests for rule boundary conditions, rule configuration and engine extensions."""

from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.functions.times import MICROS_PER_HOUR
from ledgerwatch.operators.history import HistoryCount
from ledgerwatch.rules import (
    BUILTIN_RULES,
    Check,
    RuleConfig,
    RuleEngine,
    RuleRegistry,
    id_ends_with,
)
from tests.made_up import MICROSECOND, NAN, NOON, create_input_df, make_payment

SMALL_HOURLY_PAYMENTS = [
    {"ts": NOON + timedelta(hours=hour), "amount": 19999.5} for hour in range(6)
]


def make_daily_payments(statuses):
    return [
        {"ts": NOON + timedelta(days=day), "status": status}
        for day, status in enumerate(statuses)
    ]


# Each case is one payer: their payments, their profile, and the rules that must fire on the last payment.
BOUNDARY_CASES = {
    "at the high-value limit": (
        [{"amount": 100000.0}],
        {},
        ["high_value", "round_number"],
    ),
    "under the high-value limit": ([{"amount": 99999.99}], {}, []),
    "unverified at the limit": (
        [{"amount": 10000.0}],
        {"kyc_verified": False},
        ["non_kyc_large", "round_number"],
    ),
    "identity unknown": ([{"amount": 50000.5}], {"kyc_verified": None}, []),
    "RTGS at the limit": (
        [{"payment_system": "RTGS", "amount": 200000.0}],
        {},
        ["high_value", "round_number"],
    ),
    "small RTGS": ([{"payment_system": "RTGS"}], {}, ["rtgs_small"]),
    "NaN amount": (
        [{"payment_system": "RTGS", "amount": NAN}],
        {"kyc_verified": False},
        [],
    ),
    "zero amount": ([{"amount": 0.0}], {}, ["round_number"]),
    "listed beneficiary": ([{"beneficiary_id": "B7"}], {}, ["sanctions"]),
    "five in exactly ten minutes": (
        [{}] * 4 + [{"ts": NOON + timedelta(minutes=10)}],
        {},
        ["velocity"],
    ),
    "five in a moment more": (
        [{}] * 4 + [{"ts": NOON + timedelta(minutes=10) + MICROSECOND}],
        {},
        [],
    ),
    "large after six small": (
        [*SMALL_HOURLY_PAYMENTS, {"ts": NOON + timedelta(days=1), "amount": 90000.5}],
        {},
        ["structuring"],
    ),
    "sixth goes elsewhere": (
        [
            *SMALL_HOURLY_PAYMENTS[:5],
            {**SMALL_HOURLY_PAYMENTS[5], "beneficiary_id": "B2"},
        ],
        {},
        [],
    ),
    "no beneficiary": (
        [{**fields, "beneficiary_id": None} for fields in SMALL_HOURLY_PAYMENTS],
        {},
        [],
    ),
    "idle for ninety days": (
        [{"amount": 5000.01}],
        {"last_active": NOON - timedelta(days=90)},
        ["dormant_spike"],
    ),
    "idle a moment less": (
        [{"amount": 5000.01}],
        {"last_active": NOON - timedelta(days=90) + MICROSECOND},
        [],
    ),
    "idle, at the amount limit": (
        [{"amount": 5000.0}],
        {"last_active": NOON - timedelta(days=200)},
        ["round_number"],
    ),
    "end of the night": (
        [{"ts": NOON.replace(hour=6) - MICROSECOND, "amount": 1000.5}],
        {},
        ["time_of_day"],
    ),
    "start of the day": ([{"ts": NOON.replace(hour=6), "amount": 1000.5}], {}, []),
    "four reversals in twenty": (
        make_daily_payments(["reversed"] * 4 + ["completed"] * 16),
        {},
        ["reversal_loop"],
    ),
    "four reversals in twenty-one": (
        make_daily_payments(["reversed"] * 4 + ["completed"] * 17),
        {},
        [],
    ),
    "reversals in another case": (make_daily_payments(["Reversed"] * 4), {}, []),
}


@pytest.fixture(scope="module")
def last_audit_record(spark):
    payment_fields = [
        {**fields, "payer_id": name}
        for name, (payments, _, _) in BOUNDARY_CASES.items()
        for fields in payments
    ]
    payments = create_input_df(
        spark,
        "payments",
        [
            make_payment(number, **fields)
            for number, fields in enumerate(payment_fields)
        ],
    )
    profiles = create_input_df(
        spark,
        "payer_profiles",
        [{"customer_id": name, **case[1]} for name, case in BOUNDARY_CASES.items()],
    )
    audit = RuleEngine().audit(payments, profiles, id_ends_with("7"))
    return {row.payer_id: row for row in audit.orderBy("tx_id").collect()}


@pytest.mark.parametrize("name", BOUNDARY_CASES)
def test_rule_boundary_conditions(last_audit_record, name):
    assert [
        hit.name for hit in last_audit_record[name].rules_triggered
    ] == BOUNDARY_CASES[name][2]


@pytest.mark.parametrize(
    ("name", "hit"),
    [
        (
            "at the high-value limit",
            ("high_value", 80, "amount >= 100000.0", {"amount": 100000}),
        ),
        ("listed beneficiary", ("sanctions", 100, "sanctions/pep_hit", {})),
        ("five in exactly ten minutes", ("velocity", 40, "5 txs in 10m", {"count": 5})),
        (
            "large after six small",
            ("structuring", 50, "6 small txs to B1 in 24h", {"count": 6}),
        ),
        (
            "idle for ninety days",
            ("dormant_spike", 45, "dormant 90 days then spike", {"days_dormant": 90}),
        ),
        ("end of the night", ("time_of_day", 20, "tx at unusual hour 5", {"hour": 5})),
        (
            "four reversals in twenty",
            ("reversal_loop", 60, "4 reversals in recent history", {"rev_count": 4}),
        ),
    ],
)
def test_hits_include_reason_and_metadata(last_audit_record, name, hit):
    *hit_fields, metadata = last_audit_record[name].rules_triggered[0]
    assert (*hit_fields, metadata.toPython()) == hit


def test_flag_thresholds(spark):
    scores = spark.createDataFrame(
        [(score,) for score in (39, 40, 79, 80, 119, 120)], "score int"
    )
    flags = [row[0] for row in scores.select(RuleEngine().flag()).collect()]
    assert flags == ["Low", "Medium", "Medium", "High-Risk", "High-Risk", "STR"]


def test_config_overrides_defaults_and_optional_columns_may_be_missing(spark):
    rules = {
        "velocity": {"velocity_tx_count_threshold": 3},
        "high_value": {"high_value_threshold": 1000},
        "sanctions": {},
    }
    rows = [
        (f"TX{minute}", NOON + timedelta(minutes=minute), "C7", 2000.0)
        for minute in (0, 2, 3)
    ]
    payments = spark.createDataFrame(
        rows, "tx_id string, ts timestamp_ntz, payer_id string, amount double"
    )
    result = RuleEngine(RuleConfig(rules)).evaluate(payments).orderBy("tx_id").collect()
    assert [row.score for row in result] == [80, 80, 120]
    assert result[2].rules == ["velocity", "high_value"]


def test_supports_custom_history_rule_and_sanctions_pandas_udf(spark):
    registry = RuleRegistry(inherit=BUILTIN_RULES)

    @registry.register("device_burst", weight=25)
    def device_burst(min_count: int = 3) -> Check:
        device_tx_count = HistoryCount(within=MICROS_PER_HOUR, same=("device_id",))
        return Check(
            device_tx_count.column >= min_count,
            "one device, many payments",
            history=(device_tx_count,),
        )

    @pandas_udf("boolean")
    def is_sanctioned(ids: pd.Series) -> pd.Series:
        return ids == "B9"

    engine = RuleEngine(
        RuleConfig(
            {"device_burst": {"min_count": 2}, "unheard_of": {}, "sanctions": {}}
        ),
        registry,
    )
    rows = [
        make_payment(1, device_id="D1"),
        make_payment(2, device_id="D2"),
        make_payment(3, device_id="D1", beneficiary_id="B9"),
    ]
    result = (
        engine.evaluate(
            create_input_df(spark, "payments", rows), sanctions=is_sanctioned
        )
        .orderBy("tx_id")
        .collect()
    )
    assert [row.score for row in result] == [0, 0, 125]
    assert "device_burst" not in BUILTIN_RULES


def test_empty_rule_set_returns_records_with_no_hits(spark):
    (record,) = (
        RuleEngine(RuleConfig({}))
        .audit(create_input_df(spark, "payments", [make_payment(1)] * 2))
        .collect()
    )
    assert (record.score, record.flag, record.rules_triggered) == (0, "Low", [])


def test_from_yaml_preserves_rule_order_and_accepts_bom(tmp_path):
    path = tmp_path / "rules.yml"
    path.write_text(
        "version: v2\nrules:\n  velocity:\n  high_value: {weight: 5}\nstr_threshold: 99\n",
        "utf-8-sig",
    )
    config = RuleConfig.from_yaml(str(path))
    assert config == RuleConfig(
        {"velocity": {}, "high_value": {"weight": 5}}, "v2", 99, 80, 40
    )
    assert list(config.rules) == ["velocity", "high_value"]


def test_missing_config_error_includes_file_name(tmp_path):
    with pytest.raises(MissingInputError, match="absent.yml"):
        RuleConfig.from_yaml(str(tmp_path / "absent.yml"))


@pytest.mark.parametrize(
    "text",
    [
        "",
        "rules: [velocity]",
        "rules: {",
        "str_threshold: high",
        "rules: {high_value: {high_value_threshold: lots}}",
        "rules: {high_value: {weight: 0.5}}",
    ],
)
def test_rejects_invalid_config(spark, tmp_path, text):
    (tmp_path / "rules.yml").write_text(text)
    with pytest.raises(InvalidInputError):
        RuleEngine(RuleConfig.from_yaml(str(tmp_path / "rules.yml")))
