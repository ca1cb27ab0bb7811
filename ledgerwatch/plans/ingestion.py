"""Ingest deliveries, run data quality checks on payments, and upsert stored tables.

Deliveries are read from the files in ``inbox_dir`` if given, otherwise from the ``inbox_lines`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, expr, lit, when

from ledgerwatch.errors import MissingInputError
from ledgerwatch.functions.times import is_late_arrival
from ledgerwatch.operators.joins import lookup
from ledgerwatch.plans.rule_runs import publish_audit
from ledgerwatch.rules import (
    DEFAULT_CONFIG_PATH,
    RuleConfig,
    RuleEngine,
    candidates,
    id_ends_with,
)
from ledgerwatch.rules.facts import PAYMENT_FIELDS
from ledgerwatch.sources import inbox
from ledgerwatch.sources.keyed_table import KeyedTable
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables

QUARANTINE = "quarantine.jsonl"

# Data quality defects that silently weaken a rule, as SQL predicates on a payment joined to its payer profile.
_DEFECT_CONDITIONS = {
    "unknown_payer": "has_profile IS NULL",
    "unknown_kyc": "has_profile AND kyc_verified IS NULL",
    "last_active_after_payment": "last_active > ts",
    "missing_beneficiary": "nvl(beneficiary_id, '') = ''",
    "missing_amount": "amount IS NULL",
    "non_positive_amount": "amount <= 0",
    "unknown_rail": "nvl(payment_system, '') NOT IN ('UPI', 'NEFT', 'RTGS')",
    "unknown_status": "nvl(status, '') NOT IN ('initiated', 'completed', 'blocked', 'reversed')",
    "late_arrival": "is_late",
}


def _load(parsed: DataFrame, out: Outputs) -> DataFrame:
    parsed = materialize(parsed)
    out.write_all(
        {
            "records.parquet": inbox.get_accepted_records(parsed),
            QUARANTINE: inbox.get_rejected_lines(parsed),
        }
    )
    return parsed.drop("rejected_text")


def _read_inbox_lines(tables: Tables, inbox_dir: str | None) -> DataFrame:
    return (
        inbox.read_file_lines(tables.spark, inbox_dir)
        if inbox_dir
        else tables.read("inbox_lines")
    )


def _ingest_deliveries(lines: DataFrame, out: Outputs) -> DataFrame:
    """Parse each delivery's selected file, quarantine invalid lines, and return the latest record per payment."""
    parsed = materialize(
        inbox.parse_chosen_lines(lines, inbox.select_delivery_files(lines))
    )
    out.write(QUARANTINE, inbox.get_rejected_lines(parsed))
    return inbox.get_latest_records(parsed)


def inbox_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Parse delivered CSV files with varying headers into typed records, and quarantine invalid lines."""
    return _load(
        inbox.parse_csv_lines(_read_inbox_lines(Tables(spark, data_dir), inbox_dir)),
        Outputs(spark, out_dir),
    )


def inbox_jsonl_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Parse delivered JSON Lines files into typed records, and quarantine invalid lines."""
    return _load(
        inbox.parse_json_lines(_read_inbox_lines(Tables(spark, data_dir), inbox_dir)),
        Outputs(spark, out_dir),
    )


def inbox_source_choice(
    spark: SparkSession, data_dir: str, inbox_dir: str | None = None
) -> DataFrame:
    """Report the file type selected for each delivery, preferring CSV to JSON Lines, with reconciliation counts."""
    lines = _read_inbox_lines(Tables(spark, data_dir), inbox_dir)
    files = inbox.select_delivery_files(lines)
    batch_stats = (
        inbox.parse_chosen_lines(lines, files)
        .groupBy("batch_id")
        .agg(
            expr("count(*) AS n_records"),
            expr("count_if(reject_reason IS NULL) AS n_accepted"),
            expr("count(reject_reason) AS n_rejected"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )
    return (
        files.select("batch_id", "chosen_type", "has_fallback")
        .join(batch_stats, "batch_id", "left")
        .fillna(0)
    )


def inbox_to_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    config_path: str = DEFAULT_CONFIG_PATH,
    sanctioned_suffix: str = "7",
) -> DataFrame:
    """Run the rule pipeline end to end: select delivered files, parse, validate, score and export candidates."""
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    engine = RuleEngine(RuleConfig.from_yaml(config_path))
    lines = _read_inbox_lines(tables, inbox_dir)
    if lines.isEmpty():
        raise MissingInputError(
            f"there is no delivered file to score in {inbox_dir or data_dir}"
        )
    records = materialize(_ingest_deliveries(lines, out).select(*inbox.RECORD_FIELDS))
    audit = engine.audit(
        records, tables.read("payer_profiles"), id_ends_with(sanctioned_suffix)
    )
    return candidates(publish_audit(audit, out))


def inbox_upsert_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered payments and corrections into the stored payments table.

    A record replaces a stored row only if it comes from a later line, so loads are idempotent and order-independent.
    """
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    records = _ingest_deliveries(_read_inbox_lines(tables, inbox_dir), out)
    payments = tables.read("payments", *PAYMENT_FIELDS).distinct()
    initial_rows = payments.selectExpr(
        "*", "BIGINT(NULL) AS line_id", "'kept' AS origin"
    )
    table = KeyedTable(out.folder / "payments", initial_rows.schema, ["tx_id"])
    if not table.exists():
        table.upsert(initial_rows)

    stored = table.read().selectExpr(
        "tx_id", "line_id AS stored_line_id", "origin AS stored_origin"
    )
    updates = records.join(stored, "tx_id", "left").filter(
        "stored_line_id IS NULL OR line_id > stored_line_id"
    )
    origin_expr = (
        "IF(stored_origin IN ('kept', 'updated'), 'updated', 'inserted') AS origin"
    )
    table.upsert(updates.selectExpr(*PAYMENT_FIELDS, "line_id", origin_expr))
    return table.read()


def last_active_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Advance each payer's ``last_active``, used by the dormancy rule, to their latest completed payment."""
    tables = Tables(spark, data_dir)
    profiles = tables.read("payer_profiles", "customer_id", "last_active")
    table = KeyedTable(
        Outputs(spark, out_dir).folder / "last_active", profiles.schema, ["customer_id"]
    )
    if not table.exists():
        table.upsert(profiles)

    completed = tables.read("payments", "payer_id", "ts", where="status = 'completed'")
    activity = completed.groupBy(expr("payer_id AS customer_id")).agg(
        expr("max(ts) AS latest")
    )
    updates = activity.join(table.read(), "customer_id", "left").filter(
        "last_active IS NULL OR latest > last_active"
    )
    table.upsert(updates.selectExpr("customer_id", "latest AS last_active"))

    baseline = profiles.selectExpr(
        "customer_id", "last_active AS old_last_active", "true AS had_profile"
    )
    outcome_expr = """CASE WHEN had_profile IS NULL THEN 'inserted'
                      WHEN last_active <=> old_last_active THEN 'unchanged' ELSE 'updated' END AS outcome"""
    joined = table.read().join(baseline, "customer_id", "left")
    return joined.selectExpr(
        "customer_id", "old_last_active", "last_active", outcome_expr
    )


def payment_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate payments, count defects that would silently weaken a rule, and write out the affected payments."""
    tables = Tables(spark, data_dir)
    tables.validate("payments")
    tables.validate("payer_profiles")
    payers = tables.payers("kyc_verified", "last_active").withColumn(
        "has_profile", lit(True)
    )
    payments = (
        tables.read("payments")
        .groupBy(*PAYMENT_FIELDS, is_late_arrival().alias("is_late"))
        .count()
    )
    checks = {"repeated_row": "count > 1", **_DEFECT_CONDITIONS}
    failures = [when(expr(condition), name) for name, condition in checks.items()]
    checked = lookup(payments, payers, "payer_id").withColumn(
        "failed_checks", array_compact(array(*failures))
    )
    checked = materialize(checked.select("tx_id", "count", "failed_checks"))
    Outputs(spark, out_dir).write(
        "failed_payments.jsonl", checked.filter("size(failed_checks) > 0").drop("count")
    )

    rows = [
        "struct('repeated_row' AS check_name, nvl(sum(count), 0) AS n_checked, nvl(sum(count - 1), 0) AS n_failed)"
    ]
    rows += [
        f"""struct('{name}' AS check_name, count(*) AS n_checked,
                   count_if(array_contains(failed_checks, '{name}')) AS n_failed)"""
        for name in _DEFECT_CONDITIONS
    ]
    return checked.agg(expr(f"array({', '.join(rows)}) AS rows")).selectExpr(
        "inline(rows)"
    )
