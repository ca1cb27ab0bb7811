"""Tests for inbox ingestion, checked against a line-by-line reference reader using standard library parsers.

The malformed lines in this file are synthetic test data.
"""

import csv
import json
import math
import random
import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.plans import ingestion
from ledgerwatch.plans.catalog import load_reference_sql
from ledgerwatch.rules.engine import CANDIDATE_FIELDS
from ledgerwatch.sources.inbox import RECORD_FIELDS
from tests import made_up
from tests.compare import assert_same_rows, to_dicts, run_sql

HEADER = "tx_id,timestamp,payer_id,amount,kyc_verified,status"
CSV_LINE = 'T1,2025-03-09T02:30:00.5,"C,""1""",-1.5e3,TRUE, done'
JSON_LINE = '{"tx_id": "T1", "timestamp": "2025-03-09 02:30:00", "payer_id": "C\\u00e9 NaN", "amount": 15, "status": NaN}'

TIMESTAMP_STRINGS = [
    "2025-02-30 10:00:00",
    "2024-02-29T23:59:59.999999",
    "2025-01-01T24:00:00",
    "2025-01-01 10:00:60",
    "2025-01-01",
]
TIMESTAMP_STRINGS += [
    "2025-1-1 10:00:00",
    "2025-01-01T10:00:00Z",
    "2025-01-01T10:00:00.1234567",
    "0000-01-01 00:00:00",
    "",
]
TIMESTAMP_STRINGS += [
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    " 2025-01-01 10:00:00",
]
NUMBER_STRINGS = [
    "1.",
    ".5",
    "+3",
    "1e999",
    "1E-2",
    "nan",
    "NaN",
    "Infinity",
    "0x10",
    "1d",
    " 1",
    "1_0",
    "01",
    "9" * 50,
    "-0.10",
]
NUMBER_STRINGS += [
    '"7"',
    "true",
    "null",
    "[1]",
    '{"a": 1, "a": 2}',
    "0.1234567890123456789012345678901234567890",
]


def parse_timestamp(text):
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text) if text[11:13] != "24" else None
    except ValueError:
        return None


def parse_finite_float(value):
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (ValueError, OverflowError):
        return None


def split_csv(line):
    """Split a CSV line into fields, or return None if it is malformed.

    `csv.reader` accepts stray quotes, so the fields must also round-trip to the original line.
    """
    try:
        fields = next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None
    remaining = line
    for field in fields:
        quoted = '"' + field.replace('"', '""') + '"'
        if not remaining.startswith(quoted) and '"' in field:
            return None
        remaining = remaining[
            len(quoted if remaining.startswith(quoted) else field) + 1 :
        ]
    return fields


def parse_csv_line(header, line):
    columns = [name.strip(" ") for name in split_csv(header)]
    fields = split_csv(line)
    if fields is None or len(fields) != len(columns):
        return None
    raw = defaultdict(str, reversed(list(zip(columns, fields, strict=True))))
    return {
        **{name: raw[name] or None for name in RECORD_FIELDS},
        "ts": parse_timestamp(raw["timestamp"]),
        "amount": (
            parse_finite_float(raw["amount"])
            if set(raw["amount"]) <= set("0123456789+-.eE")
            else None
        ),
        "kyc_verified": {"true": True, "false": False}.get(raw["kyc_verified"].lower()),
        "last_active": parse_timestamp(raw["last_active"]),
    }


def parse_json_line(line):
    try:
        raw = json.loads(line, parse_constant={"NaN": None}.__getitem__)
    except (ValueError, KeyError):
        return None
    if not isinstance(raw, dict):
        return None
    return {
        **{
            name: raw[name] or None if isinstance(raw.get(name), str) else None
            for name in RECORD_FIELDS
        },
        "ts": parse_timestamp(raw.get("timestamp")),
        "amount": (
            parse_finite_float(raw["amount"])
            if type(raw.get("amount")) in (int, float)
            else None
        ),
        "kyc_verified": (
            raw["kyc_verified"] if isinstance(raw.get("kyc_verified"), bool) else None
        ),
        "last_active": parse_timestamp(raw.get("last_active")),
    }


def parse_files(data_dir):
    """Return each file's parsed lines, keyed by batch ID and file type."""
    csv.field_size_limit(10**7)
    files, parsed = defaultdict(list), {}
    for line in (
        pq.read_table(f"{data_dir}/inbox_lines.parquet").sort_by("line_id").to_pylist()
    ):
        files[line["batch_id"], line["file_type"]].append(line)
    for (batch_id, file_type), lines in files.items():
        parsed[batch_id, file_type] = []
        for line in filter(lambda line: line["line_text"], lines[file_type == "csv" :]):
            text = line["line_text"]
            record = (
                parse_csv_line(lines[0]["line_text"], text)
                if file_type == "csv"
                else parse_json_line(text)
            )
            reject_reason = None if record else "malformed"
            if record and None in (record["tx_id"], record["ts"], record["payer_id"]):
                reject_reason = "missing_field"
            fields = dict.fromkeys(RECORD_FIELDS) if reject_reason else record
            parsed[batch_id, file_type].append(
                {
                    "line_id": line["line_id"],
                    "batch_id": batch_id,
                    "reject_reason": reject_reason,
                    **fields,
                }
            )
    return parsed


def select_preferred_files(data_dir):
    files = parse_files(data_dir)
    return {
        key: rows
        for key, rows in files.items()
        if key[1] == "csv" or (key[0], "csv") not in files
    }


def latest_records_by_tx_id(data_dir):
    accepted = [
        row
        for rows in select_preferred_files(data_dir).values()
        for row in rows
        if not row["reject_reason"]
    ]
    return {
        row["tx_id"]: row for row in sorted(accepted, key=lambda row: row["line_id"])
    }


def fuzz_line(line, rng, n_lines=1500):
    for _ in range(n_lines):
        text = line
        for _ in range(rng.randrange(1, 4)):
            offset = rng.choice(
                [
                    0,
                    len(text),
                    rng.randrange(len(text) + 1),
                    rng.randrange(len(text) + 1),
                ]
            )
            text = (
                text[:offset]
                + rng.choice(
                    [*"\",{}[]:\\ \tN0e.-'\u2028", "", '""', "NaN", "]]", "{}"]
                )
                + text[offset + rng.randrange(2) :]
            )
        yield text


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    rng = random.Random(3)
    csv_lines = [f"T1,{ts},C1,1,true," for ts in TIMESTAMP_STRINGS] + [
        f"T1,{TIMESTAMP_STRINGS[1]},C1,{number},yes," for number in NUMBER_STRINGS
    ]
    csv_lines += [
        CSV_LINE + "x" * 200_000,
        f'T1,{TIMESTAMP_STRINGS[1]},C1,1,False,"' + 'a""' * 50_000 + '"',
        " ",
        ",,,,,",
        '"","",,,,',
    ]
    json_prefix = JSON_LINE[:-1]
    json_lines = [f'{json_prefix}, "timestamp": "{ts}"}}' for ts in TIMESTAMP_STRINGS]
    json_lines += [
        f'{json_prefix}, "{key}": {value}}}'
        for key in ("amount", "tx_id", "kyc_verified", "x")
        for value in NUMBER_STRINGS
    ]
    json_lines += [
        JSON_LINE * 2,
        f"{JSON_LINE},{JSON_LINE}",
        f"[{JSON_LINE}]",
        f"{JSON_LINE}],[{JSON_LINE}",
        "null",
        "7",
        " ",
    ]
    json_lines += [
        JSON_LINE.replace("tx_id", "TX_ID"),
        f'{json_prefix}, "note": "' + '\\"NaN' * 50_000 + '", "x": NaN}',
    ]
    lines = made_up.inbox_lines(
        (1, "csv", [HEADER, CSV_LINE, *csv_lines, *fuzz_line(CSV_LINE, rng)]),
        (
            2,
            "csv",
            [
                ' payer_id ,"tx_id",TX_ID,tx_id,timestamp',
                f"C1,first,other,second,{TIMESTAMP_STRINGS[1]}",
            ],
        ),
        (3, "csv", ["", "one field", "two,fields"]),
        (4, "jsonl", [JSON_LINE, *json_lines, *fuzz_line(JSON_LINE, rng)]),
    )
    return made_up.write_tables(tmp_path_factory.mktemp("hostile"), inbox_lines=lines)


@pytest.mark.parametrize("data", ["hostile_dir", "small_dir"])
@pytest.mark.parametrize(
    ("kind", "job"),
    [("csv", ingestion.inbox_csv_load), ("jsonl", ingestion.inbox_jsonl_load)],
)
def test_lines_are_parsed_or_quarantined(spark, request, tmp_path, data, kind, job):
    data_dir = request.getfixturevalue(data)
    expected = [
        row
        for key, rows in parse_files(data_dir).items()
        if key[1] == kind
        for row in rows
    ]
    assert_same_rows(to_dicts(job(spark, data_dir, str(tmp_path))), expected)

    text_by_line_id = {
        line["line_id"]: line["line_text"]
        for line in run_sql(data_dir, "FROM inbox_lines")
    }
    quarantined = spark.read.json(str(tmp_path / ingestion.QUARANTINE)).collect()
    rejected = {
        row["line_id"]: (row["reject_reason"], text_by_line_id[row["line_id"]])
        for row in expected
        if row["reject_reason"]
    }
    assert {
        row.line_id: (row.reject_reason, row.line_text) for row in quarantined
    } == rejected
    assert pq.read_table(tmp_path / "records.parquet").num_rows == len(expected) - len(
        rejected
    )


def test_source_choice_prefers_csv_and_reports_batch_stats(spark, awkward_dir):
    files, expected = parse_files(awkward_dir), []
    for (batch_id, file_type), rows in select_preferred_files(awkward_dir).items():
        timestamps = [row["ts"] for row in rows if not row["reject_reason"]]
        expected.append(
            {
                "batch_id": batch_id,
                "chosen_type": file_type,
                "has_fallback": file_type == "csv" and (batch_id, "jsonl") in files,
                "n_records": len(rows),
                "n_accepted": len(timestamps),
                "n_rejected": len(rows) - len(timestamps),
                "first_ts": min(timestamps, default=None),
                "last_ts": max(timestamps, default=None),
            }
        )
    assert_same_rows(
        to_dicts(ingestion.inbox_source_choice(spark, awkward_dir)), expected
    )


def test_inbox_scoring_matches_reference_sql_on_latest_records(
    spark, awkward_dir, tmp_path
):
    records = made_up.make_arrow_table(
        made_up.TABLES["audit_archive"] + ", last_active timestamp_ntz",
        list(latest_records_by_tx_id(awkward_dir).values()),
    )
    pq.write_table(records, tmp_path / "records.parquet")
    verdicts_sql = load_reference_sql("rule_verdicts").replace(
        load_reference_sql("payment_facts"),
        f"""SELECT h.* EXCLUDE (score, flag), payer_id LIKE '%7' OR beneficiary_id LIKE '%7' AS sanctioned,
                floor((epoch_us(ts) - epoch_us(coalesce(h.last_active, p.last_active))) / 86400e6) AS idle_days
            FROM ({load_reference_sql("history_counts")}) h LEFT JOIN payer_profiles p ON customer_id = payer_id""",
    )
    expected = run_sql(
        awkward_dir,
        f"""WITH considered AS (FROM '{tmp_path}/records.parquet')
            SELECT {", ".join(CANDIDATE_FIELDS)} FROM ({verdicts_sql}) WHERE flag <> 'Low'""",
    )
    assert_same_rows(
        to_dicts(ingestion.inbox_to_candidates(spark, awkward_dir, str(tmp_path))),
        expected,
    )
    counts = json.loads((tmp_path / "rule_audit_counts.json").read_text())
    assert counts == {"audits": records.num_rows, "candidates": len(expected)}


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    corrections = [
        f"T1,2025-01-01 10:00:00,C1,{amount},true,completed" for amount in range(300)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "payments-9.csv").write_text(
        "\r\n".join([HEADER, *corrections]), "utf-8-sig"
    )
    (tmp_path / "in" / "payments-9.jsonl").write_text(JSON_LINE)
    (tmp_path / "in" / "payments-99991231.jsonl").write_text(
        JSON_LINE.replace("T1", "T2")
    )
    data_dir = made_up.write_tables(tmp_path)
    inbox_dir = str(tmp_path / "in")

    loaded_df = ingestion.inbox_csv_load(spark, data_dir, inbox_dir=inbox_dir)
    assert [row.amount for row in loaded_df.orderBy("line_id").collect()] == list(
        range(300)
    )
    merged_df = ingestion.inbox_upsert_payments(spark, data_dir, inbox_dir=inbox_dir)
    assert dict(merged_df.select("tx_id", "amount").collect()) == {"T1": 299, "T2": 15}

    (tmp_path / "in" / "other-09.csv").write_text(HEADER)
    with pytest.raises(InvalidInputError, match="same delivery"):
        ingestion.inbox_csv_load(spark, data_dir, inbox_dir=inbox_dir)


def test_upsert_keeps_latest_batch_for_ids_up_to_64_bits(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for batch_id, amount in ((20250430120000, 1), (20250501080000, 2)):
        (tmp_path / "in" / f"payments-{batch_id}.csv").write_text(
            f"{HEADER}\nT1,2025-01-01 10:00:00,C1,{amount},true,x"
        )
    data_dir = made_up.write_tables(tmp_path)
    inbox_dir = str(tmp_path / "in")
    merged_df = ingestion.inbox_upsert_payments(spark, data_dir, inbox_dir=inbox_dir)
    assert [row.amount for row in merged_df.collect()] == [2]

    (tmp_path / "in" / f"payments-{10**19}.csv").write_text(HEADER)
    with pytest.raises(InvalidInputError, match="64 bits"):
        ingestion.inbox_csv_load(spark, data_dir, inbox_dir=inbox_dir)


def test_missing_inbox_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no .csv or .jsonl file"):
        ingestion.inbox_to_candidates(spark, str(tmp_path), inbox_dir=str(tmp_path))
    with pytest.raises(MissingInputError, match="no delivered file"):
        ingestion.inbox_to_candidates(spark, made_up.write_tables(tmp_path / "empty"))
    with pytest.raises(MissingInputError, match="inbox_lines"):
        ingestion.inbox_to_candidates(spark, str(tmp_path))


def test_quality_report_error_lists_missing_columns_and_type_mismatches(
    spark, tmp_path
):
    schema = (
        made_up.TABLES["payments"]
        .replace("amount double", "amount string")
        .replace("ip string,", "")
    )
    pq.write_table(
        made_up.make_arrow_table(schema, []),
        f"{made_up.write_tables(tmp_path)}/payments.parquet",
    )
    with pytest.raises(
        InvalidInputError,
        match="amount must be double but is string; ip must be string but is absent",
    ):
        ingestion.payment_quality_report(spark, str(tmp_path))
