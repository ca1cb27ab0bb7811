"""First-line screening of current payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, when

from ledgerwatch import reports
from ledgerwatch.functions.columns import format_list_as_string
from ledgerwatch.functions.verdicts import CANDIDATE_FLAGS, LOW
from ledgerwatch.operators.joins import lookup
from ledgerwatch.rules.screening import is_ip_ok, screen_payments, settled_status
from ledgerwatch.sources import outputs
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize_and_measure
from ledgerwatch.sources.tables import Tables


def publish_screening(tables: Tables, out: Outputs) -> DataFrame:
    """Screen all payments, write the audit log and its summaries, and return the audit records."""
    audit, counts = materialize_and_measure(
        screen_payments(
            tables.read("payments"),
            tables.read("payer_profiles"),
            tables.read("watchlist"),
        ),
        without_profile=expr("count_if(NOT has_profile)"),
        **{
            flag: expr(f"count_if(flag = '{flag}')") for flag in (LOW, *CANDIDATE_FLAGS)
        },
    )
    audit = audit.drop("has_profile")
    hour_exprs = [f"hour_counts[{hour}] AS hour_{hour:02d}" for hour in range(24)]
    out.write_all(
        {
            outputs.SCREENING_AUDIT: audit,
            outputs.SCREENING_SUMMARY: audit.withColumn(
                "reasons", format_list_as_string("reasons")
            ),
            "hourly_volume.csv": reports.compute_hourly_volume(audit)
            .selectExpr("tx_date", *hour_exprs)
            .orderBy("tx_date"),
            "reason_counts.csv": reports.count_reasons(audit),
        }
    )
    out.write_counts("screening_counts.json", counts)
    return audit


def screening_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Screen every payment using the payer profile, watchlist, IP address and payment history.

    Writes the audit log as JSON Lines and CSV, the volume by date and hour, the hits per reason, and the number of
    payments per flag and without a payer profile.
    """
    return publish_screening(Tables(spark, data_dir), Outputs(spark, out_dir)).select(
        "tx_id",
        "ts",
        "payer_id",
        "status",
        "kyc_verified",
        "risk_tier",
        "device_ok",
        "score",
        "reasons",
        "flag",
    )


def ip_block_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payment's IP address and resolve its status to completed, blocked or reversed."""
    payments = (
        Tables(spark, data_dir)
        .distinct("payments", "ip", "status")
        .withColumn("device_ok", is_ip_ok())
    )
    return payments.select(
        "tx_id",
        "device_ok",
        expr("status AS old_status"),
        settled_status().alias("new_status"),
    )


def sanctions_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose payer or beneficiary is on the watchlist, with the matching list types."""
    tables = Tables(spark, data_dir)
    lists_by_entity = (
        tables.read("watchlist")
        .groupBy("entity_id")
        .agg(collect_set("list_type").alias("lists"))
    )
    payments = tables.distinct("payments", "payer_id", "beneficiary_id")
    for party in ("payer", "beneficiary"):
        payments = lookup(
            payments,
            lists_by_entity.toDF(f"{party}_id", f"{party}_lists"),
            f"{party}_id",
        )
    hits = payments.selectExpr(
        "tx_id",
        "payer_id",
        "beneficiary_id",
        "payer_lists IS NOT NULL AS payer_listed",
        "beneficiary_lists IS NOT NULL AS beneficiary_listed",
        "sort_array(array_union(nvl(payer_lists, array()), nvl(beneficiary_lists, array()))) AS list_types",
    )
    return hits.filter("payer_listed OR beneficiary_listed")


def starter_kyc_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    amount_limit: float = 5000.0,
) -> DataFrame:
    """Run a basic KYC check that flags payments above ``amount_limit`` from unverified senders."""
    tables = Tables(spark, data_dir)
    payments = tables.distinct(
        "payments", "ts", "payer_id", "beneficiary_id", "amount", "payment_system"
    )
    senders = tables.payers("kyc_verified")
    is_flagged = (expr("NOT kyc_verified") & (col("amount") > amount_limit)).eqNullSafe(
        True
    )
    verdicts = lookup(payments, senders, "payer_id").select(
        expr(
            "struct(tx_id, ts, payer_id AS sender, beneficiary_id AS receiver, amount, payment_system) AS tx"
        ),
        expr("struct(payer_id AS id, kyc_verified) AS sender"),
        is_flagged.alias("flagged"),
        when(is_flagged, "non-kyc large amount").otherwise("").alias("reason"),
    )
    published = Outputs(spark, out_dir).publish("kyc_verdicts.jsonl", verdicts)
    return published.select(
        "tx.tx_id",
        "tx.sender",
        "tx.receiver",
        "tx.amount",
        "sender.kyc_verified",
        "flagged",
        "reason",
    )
