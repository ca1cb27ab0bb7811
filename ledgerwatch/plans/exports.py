"""Export jobs for the audit archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerwatch import schemas
from ledgerwatch.functions.columns import format_list_as_string
from ledgerwatch.functions.times import timestamp_sql
from ledgerwatch.rules import candidates
from ledgerwatch.sources import outputs
from ledgerwatch.sources.audit_trail import AuditTrail
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.tables import Tables


def candidate_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export flagged audit records to CSV with their reasons formatted as a string, and read the export back."""
    flagged = candidates(
        Tables(spark, data_dir).read("audit_archive"),
        format_list_as_string("reasons").alias("reasons_text"),
    )
    out = Outputs(spark, out_dir)
    out.write(outputs.CANDIDATES, flagged.distinct().replace("", None))
    return out.read(outputs.CANDIDATES, flagged.schema)


def audit_trail_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run_before: datetime = datetime(2025, 1, 20, 12),
) -> DataFrame:
    """Load the archive into an append-only audit trail in two overlapping runs, and return its daily manifest."""
    archive = Tables(spark, data_dir).read("audit_archive")
    trail = AuditTrail(
        Outputs(spark, out_dir).folder / "audit_trail", schemas.TABLES["audit_archive"]
    )
    trail.append(archive.filter(f"ts < {timestamp_sql(first_run_before)}"), "first")
    trail.append(archive, "second")
    return (
        trail.read()
        .groupBy("tx_date")
        .agg(
            expr("count(*) AS n_records"),
            expr("count_if(run_name = 'first') AS n_first_run"),
            expr("count_if(run_name = 'second') AS n_second_run"),
            expr("sum(nvl(array_size(reasons), 0)) AS n_reasons"),
            expr("sum(nvl(score, 0)) AS score_sum"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )
