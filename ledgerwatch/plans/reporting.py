"""Aggregations for the supervisory report and charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerwatch import reports
from ledgerwatch.functions.columns import null_as
from ledgerwatch.plans import archive
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.tables import Tables


def compliance_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write payment counts by monitoring layer and verdict."""
    tables = Tables(spark, data_dir)
    layers = {
        "rule_flag": tables.distinct("audit_archive", "flag").select("flag"),
        "final_flag": archive.compute_blended_scores(tables).select("final_flag"),
        "ml_pred_by_threshold": archive.apply_best_model_threshold(tables).select(
            "ml_pred_by_threshold"
        ),
        "ensemble_pred": archive.compute_ensemble_scores(tables).select(
            "ensemble_pred"
        ),
    }
    summary = reports.compute_verdict_shares(layers).sortWithinPartitions(
        "layer", "verdict"
    )
    return Outputs(spark, out_dir).publish("compliance_summary.csv", summary)


def escalation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate rule flags, model labels and final flags to show model-only alerts and those the blend drops."""
    verdicts = archive.compute_blended_scores(
        Tables(spark, data_dir), "flag"
    ).withColumnRenamed("flag", "rule_flag")
    group_cols = (null_as("rule_flag"), null_as("ml_label"), "final_flag")
    counts = verdicts.groupBy(*group_cols).agg(expr("count(*) AS n_payments"))
    rule_flag_total = F.sum("n_payments").over(Window.partitionBy("rule_flag"))
    return counts.withColumn("share_of_rule_flag", col("n_payments") / rule_flag_total)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each reason appears in the audit archive, most frequent first."""
    with_reasons = Tables(spark, data_dir).distinct(
        "audit_archive", "reasons", where="size(reasons) > 0"
    )
    return reports.count_reasons(with_reasons)


def volume_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by date and hour of day."""
    return reports.compute_hourly_volume(
        Tables(spark, data_dir).distinct("payments", "ts")
    )


def flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of archived flags within each risk tier and payment rail."""
    group_cols = ("risk_tier", "payment_system", "flag")
    counts = (
        Tables(spark, data_dir)
        .distinct("audit_archive", *group_cols, "amount", "score")
        .groupBy(*map(null_as, group_cols))
        .agg(
            expr("count(*) AS n_payments"),
            expr("nvl(sum(amount), 0) AS total_amount"),
            expr("avg(score) AS mean_score"),
        )
    )
    share = col("n_payments") / F.sum("n_payments").over(
        Window.partitionBy("risk_tier", "payment_system")
    )
    return counts.select(
        *group_cols, "n_payments", share.alias("share"), "total_amount", "mean_score"
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of blended risk scores for each final flag."""
    return reports.compute_histogram(
        archive.compute_blended_scores(Tables(spark, data_dir)),
        "combined_score",
        "final_flag",
    )
