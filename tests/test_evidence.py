"""Tests that arbitrarily nested evidence round-trips through the audit trail and is searchable by path."""

import json

import pytest
from pyspark.sql.functions import array, expr, lit, parse_json, to_date

from ledgerwatch import schemas
from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.plans.evidence import (
    evidence_path_catalog,
    index_evidence,
    records_with_evidence,
    rule_evidence_trail,
    stored_evidence,
)
from ledgerwatch.plans.rule_runs import publish_audit
from ledgerwatch.rules import Check, RuleConfig, RuleEngine, RuleRegistry
from ledgerwatch.rules.evidence import flatten_evidence, find_shared_evidence
from ledgerwatch.rules.evidence_index import EvidenceIndex
from ledgerwatch.sources import outputs
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.record_store import RecordStore
from tests import made_up
from tests.made_up import make_payment
from tests.test_record_store import SMALL_LAYOUT, count_scanned_rows

# Synthetic edge-case strings.
TEXTS = ["", " 7 ", "7", "true", "null", '{"a": 1}', 'say "no"\\\n\t\x00', "漢字 😀"]


def anything() -> Check:
    evidence = {
        "texts": lit(TEXTS),
        "deep": expr(
            "array(map('0', array(named_struct('n', amount, 'none', STRING(NULL)))))"
        ),
        "free": parse_json("meta"),
        "on": to_date("ts"),
        "nothing": array(),
    }
    return Check(lit(True), "always", evidence)


@pytest.fixture(scope="module")
def run_dir(spark, tmp_path_factory):
    registry = RuleRegistry()
    out_dir = tmp_path_factory.mktemp("run")
    registry.register("anything", weight=1)(anything)
    payments = [
        make_payment(1, amount=0.1, meta='[true, 7, {"k": "7"}]'),
        make_payment(2, amount=1e15, meta='"7"'),
    ]
    audit = RuleEngine(RuleConfig({"anything": {}}), registry).audit(
        made_up.create_input_df(spark, "payments", payments).drop("received_at")
    )
    publish_audit(audit, Outputs(spark, out_dir))
    index_evidence(spark, str(out_dir))
    return out_dir


def test_audit_trail_is_written_as_nested_json(run_dir):
    lines = [
        line
        for part in (run_dir / outputs.RULE_AUDIT).glob("part-*")
        for line in part.read_text().split("\n")
    ]
    first_record = min(
        map(json.loads, filter(None, lines)), key=lambda record: record["tx_id"]
    )
    assert first_record["rules_triggered"][0]["metadata"] == {
        "texts": TEXTS,
        "deep": [{"0": [{"n": 0.1, "none": None}]}],
        "free": [True, 7, {"k": "7"}],
        "on": "2025-03-10",
        "nothing": [],
    }


def test_flatten_evidence_preserves_scalar_paths_and_types(spark, run_dir):
    scalars_df = flatten_evidence(
        Outputs(spark, run_dir).read(outputs.RULE_AUDIT, schemas.RULE_AUDIT)
    )
    assert {
        row.path: row[3:] for row in scalars_df.filter("tx_id = 'TX0001'").collect()
    } == {
        **{
            f"texts.{index}": ("text", None, text, None)
            for index, text in enumerate(TEXTS)
        },
        "deep.0.0.0.n": ("number", 0.1, None, None),
        "deep.0.0.0.none": ("null", None, None, None),
        "free.0": ("boolean", None, None, True),
        "free.1": ("number", 7, None, None),
        "free.2.k": ("text", None, "7", None),
        "on": ("text", None, "2025-03-10", None),
    }


@pytest.mark.parametrize(
    ("path", "value", "found"),
    [
        ("free", "7", [2]),
        ("free", 7, []),
        ("free.1", 7.0, [1]),
        ("free.1", "7", []),
        ("free.0", True, [1]),
        ("free.0", 1, []),
        ("free.*.k", "7", [1]),
        ("deep.0.0.0.n", 1e15, [2]),
        ("deep.0.0.0.none", None, [1, 2]),
        ("deep.0.0.0.absent", None, []),
        ("texts.*", "", [1, 2]),
    ],
)
@pytest.mark.parametrize("search", [records_with_evidence, stored_evidence])
def test_search_matches_path_and_typed_value(
    spark, run_dir, search, path, value, found
):
    records_df = search(spark, str(run_dir), "anything", path, json.dumps(value))
    assert sorted(int(row.tx_id[2:]) for row in records_df.collect()) == found


def test_search_handles_unknown_rule_invalid_value_and_missing_input(
    spark, run_dir, tmp_path
):
    assert records_with_evidence(
        spark, str(run_dir), "another rule", "free.1", "7"
    ).isEmpty()
    for value in ("pep", "[1]"):
        with pytest.raises(InvalidInputError):
            records_with_evidence(spark, str(run_dir), "anything", "free", value)
    with pytest.raises(MissingInputError):
        records_with_evidence(spark, str(tmp_path), "anything", "free", "7")


def test_payer_and_beneficiary_watchlist_matches_are_deduplicated_and_ordered(
    spark, tmp_path
):
    entries = [(5, "C1", "pep"), (2, "B1", None), (1, "C1", "sanctions")]
    watchlist = [
        dict(zip(("entry_id", "entity_id", "list_type"), entry, strict=True))
        for entry in entries
    ]
    payments = [make_payment(1), make_payment(2, beneficiary_id="C1")]
    scalars_df = rule_evidence_trail(
        spark, made_up.write_tables(tmp_path, payments=payments, watchlist=watchlist)
    )
    assert [
        row.text_value for row in scalars_df.orderBy("tx_id", "path").collect()
    ] == [
        *("C1", "sanctions", "B1", None, "C1", "pep"),
        *("C1", "sanctions", "C1", "pep"),
    ]


def test_path_catalog_collapses_array_indices_but_not_keys_or_types(spark, run_dir):
    assert {
        row[1:3]: row[3:]
        for row in evidence_path_catalog(spark, "", str(run_dir)).collect()
    } == {
        ("texts.*", "text"): (2 * len(TEXTS), 2, len(TEXTS), None, None),
        ("deep.*.0.*.n", "number"): (2, 2, 2, 0.1, 1e15),
        ("deep.*.0.*.none", "null"): (2, 2, 0, None, None),
        ("free", "text"): (1, 1, 1, None, None),
        ("free.*", "boolean"): (1, 1, 1, None, None),
        ("free.*", "number"): (1, 1, 1, 7, 7),
        ("free.*.k", "text"): (1, 1, 1, None, None),
        ("on", "text"): (2, 2, 1, None, None),
    }


def make_device_audit_trail(spark, n_records):
    """Build an audit trail of device evidence, with payers assigned round-robin.

    Every third record lists the default device twice; the others each list a unique device.
    """
    devices_expr = (
        "IF(id % 3 = 0, array('default', '', 'default'), array('device ' || id))"
    )
    evidence_expr = f"parse_json(to_json(struct({devices_expr} AS ids)))"
    return spark.range(n_records).selectExpr(
        "format_string('TX%04d', id) AS tx_id",
        "'C' || id % 5 AS payer_id",
        "TIMESTAMP_NTZ'2025-03-10 12:00:00' + id * INTERVAL 1 MICROSECOND AS ts",
        f"array(struct('device' AS name, {evidence_expr} AS metadata)) AS rules_triggered",
    )


def test_shared_evidence_counts_distinct_payers_and_records(spark):
    audit_df = make_device_audit_trail(spark, 19)
    last_ts = made_up.NOON + 18 * made_up.MICROSECOND
    assert find_shared_evidence(audit_df).collect() == [
        ("device", "ids.*", "default", 5, 7, made_up.NOON, last_ts)
    ]
    assert find_shared_evidence(audit_df, min_payers=6).isEmpty()


def test_index_prunes_scan_for_rare_value_and_returns_all_matches_for_frequent_value(
    spark, tmp_path
):
    run_outputs = Outputs(spark, tmp_path)
    RecordStore.of(
        make_device_audit_trail(spark, 3300), "first", run_outputs, SMALL_LAYOUT
    )
    index = EvidenceIndex.build(run_outputs, SMALL_LAYOUT)
    rare_df = index.search("device", "ids.0", "device 1234")
    assert 0 < count_scanned_rows(rare_df) <= SMALL_LAYOUT.group_rows and [
        row.tx_id for row in rare_df.collect()
    ] == ["TX1234"]
    assert [
        index.search("device", path, "default").count() for path in ("ids.*", "ids.1")
    ] == [1100, 0]

    RecordStore.of(make_device_audit_trail(spark, 5), "second", run_outputs)
    with pytest.raises(MissingInputError, match="no evidence index"):
        EvidenceIndex.open(run_outputs)
