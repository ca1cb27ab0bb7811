"""Tests for outputs, upsert tables and the audit trail: round trips, reruns and failure recovery."""

import json
from collections import Counter
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ledgerwatch.errors import MissingInputError
from ledgerwatch.functions.columns import format_list_as_string
from ledgerwatch.plans.ingestion import last_active_refresh, payment_quality_report
from ledgerwatch.plans.rule_runs import incremental_rule_scoring, rule_engine_audit
from ledgerwatch.plans.screening import screening_audit
from ledgerwatch.schemas import SCREENING_AUDIT, SCREENING_SUMMARY, TABLES
from ledgerwatch.sources.audit_trail import AuditTrail
from ledgerwatch.sources.keyed_table import KeyedTable
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize, release, get_checkpoint_dir
from tests import made_up
from tests.compare import assert_same_rows, to_dicts


def inject_failure(df):
    return df.filter(raise_error("stopped on purpose").isNull())


@pytest.mark.parametrize("name", ["rows.csv", "rows.jsonl", "rows.parquet"])
def test_round_trip_preserves_values(spark, tmp_path, name):
    texts = [
        " padded ",
        "a,b",
        '"quoted"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
        "#hash",
        "ழ🙂",
        "",
        None,
        "null",
    ]
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
        None,
    ]
    amounts = [0.1 + 0.2, 1e300, -5e-324, None]
    rows = [
        (text, n, timestamps[n % 4], amounts[n % 4], text)
        for n, text in enumerate(texts)
    ]
    input_df = spark.createDataFrame(
        rows, "first string, n int, ts timestamp_ntz, amount double, last string"
    )
    out = Outputs(spark, str(tmp_path))
    out.write(name, input_df)
    stored_df = out.read(name, input_df.schema)
    assert [
        tuple(row.values()) for row in stored_df.orderBy("n").toArrow().to_pylist()
    ] == rows


def test_output_overwrite_is_atomic(spark, tmp_path):
    out = Outputs(spark, str(tmp_path))
    out.write("numbers.csv", spark.range(5))
    with pytest.raises(PySparkException, match="stopped on purpose"):
        out.write("numbers.csv", inject_failure(spark.range(9)))
    assert out.read("numbers.csv", "id long").count() == 5
    out.write("numbers.csv", spark.range(2))
    assert out.read("numbers.csv", "id long").count() == 2
    with pytest.raises(MissingInputError, match="others.csv"):
        out.read("others.csv", "id long")


def test_empty_candidates_csv_has_header(spark, tmp_path):
    rule_engine_audit(
        spark,
        made_up.write_tables(tmp_path / "data", payments=[made_up.make_payment(1)]),
        str(tmp_path),
    )
    contents = {
        part.read_text() for part in (tmp_path / "candidates.csv").glob("part-*")
    }
    assert contents == {"tx_id,ts,payer_id,beneficiary_id,amount,flag,score\n"}


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).path.removeprefix("file:") in name for name in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_screening_writes_audit_log_and_summaries(spark, awkward_dir, tmp_path):
    audit = screening_audit(spark, awkward_dir, str(tmp_path)).collect()
    out = Outputs(spark, str(tmp_path))
    audit_log_df = out.read("screening_audit.jsonl", SCREENING_AUDIT).withColumn(
        "reasons", format_list_as_string("reasons")
    )
    assert_same_rows(
        to_dicts(out.read("screening_summary.csv", SCREENING_SUMMARY)),
        to_dicts(audit_log_df),
    )

    hits = [
        (row.reason, int(row.n_hits))
        for row in out.read_as_text("reason_counts.csv").collect()
    ]
    reasons = Counter(reason for row in audit for reason in row.reasons)
    assert hits == sorted(reasons.items(), key=lambda hit: (-hit[1], hit[0]))
    assert sum(
        int(cell)
        for row in out.read_as_text("hourly_volume.csv").collect()
        for cell in row[1:]
    ) == len(audit)
    counts = {
        "without_profile": sum(row.payer_id in ("C8", "C9") for row in audit),
        **Counter(r.flag for r in audit),
    }
    assert json.loads((tmp_path / "screening_counts.json").read_text()) == counts


def test_quality_report_lists_each_failing_payment(spark, tmp_path):
    payments = [
        made_up.make_payment(1),
        made_up.make_payment(2, amount=made_up.NAN, status="Done"),
        *[made_up.make_payment(3)] * 2,
    ]
    profiles = [{"customer_id": "C1", "kyc_verified": True}]
    data_dir = made_up.write_tables(
        tmp_path, payments=payments, payer_profiles=profiles
    )
    payment_quality_report(spark, data_dir, data_dir)
    failed_df = spark.read.json(f"{data_dir}/failed_payments.jsonl").select(
        "tx_id", "failed_checks"
    )
    assert dict(failed_df.collect()) == {
        "TX0002": ["missing_amount", "unknown_status"],
        "TX0003": ["repeated_row"],
    }


def test_last_active_never_decreases(spark, tmp_path):
    for days in (5, 2):
        payments = [made_up.make_payment(days, ts=made_up.NOON + timedelta(days=days))]
        result = last_active_refresh(
            spark,
            made_up.write_tables(tmp_path / str(days), payments=payments),
            str(tmp_path),
        )
        assert [row.last_active for row in result.collect()] == [
            made_up.NOON + timedelta(days=5)
        ]


def test_upserts_survive_failures_and_compaction(spark, folder):
    schema, expected = "key int, value int", {}
    table = KeyedTable(folder / "table", schema, ["key"], compact_after=3)
    for step in range(6):
        changes = {
            key: None if key == step else step for key in range(step % 2, step + 2)
        }
        table.upsert(
            spark.createDataFrame(list(changes.items()), schema), {"step": step}
        )
        expected.update(changes)
        assert dict(table.read().collect()) == expected
        assert table.progress() == {"step": step}
    with pytest.raises(PySparkException, match="stopped on purpose"):
        table.upsert(inject_failure(table.read()), {"step": 99})
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.progress() == {"step": 5}


def test_audit_trail_append_is_idempotent_after_partial_failure(
    spark, folder, tmp_path, monkeypatch
):
    rows = [
        {
            **made_up.make_payment(n, ts=made_up.NOON + timedelta(days=n % 3)),
            "reasons": ["a", None],
        }
        for n in range(12)
    ]
    records = made_up.create_input_df(spark, "audit_archive", rows + rows[:4])
    trail = AuditTrail(folder, TABLES["audit_archive"])

    original_move_to = Location.move_to

    def fail_after_first_partition(source, target):
        if folder.names():
            raise OSError("stopped on purpose")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(Location, "move_to", fail_after_first_partition)
        trail.append(records, "stopped")
    first_run_files = {
        path: path.read_bytes() for path in tmp_path.glob("tx_date=*/*/part-*")
    }
    trail.append(records, "repeated")
    trail.append(records, "needless")

    assert dict(trail.read().groupBy("run_name").count().collect()) == {
        "stopped": 4,
        "repeated": 8,
    }
    assert_same_rows(
        to_dicts(trail.read().select(records.columns)), to_dicts(records.distinct())
    )
    assert first_run_files and all(
        path.read_bytes() == content for path, content in first_run_files.items()
    )


def test_late_payments_behind_watermark_are_scored(spark, tmp_path):
    payments = [made_up.make_payment(n) for n in range(1, 4)]
    for new_payments in (
        [],
        [made_up.make_payment(4)],
        [made_up.make_payment(0, received_at=datetime(2025, 3, 1))],
    ):
        payments += new_payments
        data_dir = made_up.write_tables(tmp_path / "data", payments=payments)
        result = incremental_rule_scoring(
            spark, data_dir, str(tmp_path), earlier_runs=[]
        )
    expected = [(3, 0, 0), (1, 0, 0), (1, 0, 0), (1, 0, 0), (2, 0, 40)]
    assert [
        (row.first_run, row.first_score, row.score) for row in sorted(result.collect())
    ] == expected


def test_csv_is_splittable_only_without_multiline_fields(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    out = Outputs(spark, str(tmp_path))
    for text, is_splittable in (('"a, ""b"""', True), ('"a\nb"', False)):
        (tmp_path / "foreign.csv").write_text(
            "n,text\r\n" + "".join(f"{n},{text}\r\n" for n in range(1000))
        )
        df = out.read_as_text("foreign.csv")
        assert (
            df.rdd.getNumPartitions() > 1
        ) == is_splittable and df.distinct().count() == 1000


def test_release_deletes_materialized_files(spark):
    df = materialize(spark.range(3))
    file = Location(spark, df.inputFiles()[0])
    release(df)
    assert not file.parent.exists()
