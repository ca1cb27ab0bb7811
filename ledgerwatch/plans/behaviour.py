"""Behavioural profiles that compare accounts with their own history or with their peers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hour,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    when,
)

from ledgerwatch.functions.columns import null_as
from ledgerwatch.functions.times import MICROS_PER_DAY, truncate_to_hour
from ledgerwatch.ml.drift import compute_drift_scores
from ledgerwatch.operators.baselines import compare_to_baselines
from ledgerwatch.operators.history import with_exposure
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.running import (
    Reach,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables

_QUANTILES_PER_MILLE = (500, 900, 990, 999)

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000


def rolling_30d_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payer's rolling 30-day payment count, total and maximum amount for each payment."""
    payments = Tables(spark, data_dir).read(
        "payments", "tx_id", "payer_id", "ts", "amount"
    )
    return with_exposure(payments, 30 * MICROS_PER_DAY).selectExpr(
        "tx_id",
        "payer_id",
        "ts",
        "n_in_span AS n_30d",
        "amount_in_span AS amount_30d",
        "max_in_span AS max_30d",
    )


def upi_volume_spikes(
    spark: SparkSession, data_dir: str, spike_ratio: float = 2.0
) -> DataFrame:
    """Compare each hour's UPI volume with the mean for the same hour over the previous seven days."""
    payments = Tables(spark, data_dir).distinct(
        "payments", "ts", where="payment_system = 'UPI'"
    )
    hourly_counts = payments.groupBy(truncate_to_hour("ts").alias("hour_start")).agg(
        expr("count(*) AS n_payments")
    )
    epoch_day = expr("unix_date(DATE(hour_start))")
    prior_week_window = (
        Window.partitionBy(hour("hour_start")).orderBy(epoch_day).rangeBetween(-7, -1)
    )
    has_full_week = epoch_day >= hourly_counts.agg(F.min(epoch_day)).scalar() + 7
    return (
        hourly_counts.withColumn(
            "baseline",
            coalesce(F.sum("n_payments").over(prior_week_window), lit(0)) / 7,
        )
        .withColumn("baseline", when(has_full_week, col("baseline")))
        .withColumn("spike_ratio", try_divide("n_payments", "baseline"))
        .withColumn("is_spike", (col("spike_ratio") >= spike_ratio).eqNullSafe(True))
    )


def night_activity_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payer's daily night-time payment count with their night-time share over all prior days."""
    daily_counts = (
        Tables(spark, data_dir)
        .distinct("payments", "payer_id", "ts")
        .groupBy("payer_id", expr("DATE(ts) AS tx_date"))
        .agg(expr("count_if(hour(ts) <= 5) AS n_night"), expr("count(*) AS n_day"))
    )
    prior_window = (
        Window.partitionBy("payer_id")
        .orderBy("tx_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_prior = F.sum("n_day").over(prior_window)
    prior_stats = {
        "n_prior": coalesce(n_prior, lit(0)),
        "prior_night_share": F.sum("n_night").over(prior_window) / n_prior,
    }
    night_activity = daily_counts.withColumns(prior_stats).filter("n_night > 0")
    return night_activity.withColumn(
        "expected_night", expr("prior_night_share * n_day")
    )


def device_ip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each payer's devices, IP addresses, devices shared with others, and simultaneous device and IP changes."""
    payments = Tables(spark, data_dir).read(
        "payments", "tx_id", "payer_id", "ts", "device_id", "ip"
    )
    device_ip_expr = (
        "IF(device_id IS NULL OR ip IS NULL, NULL, struct(ts, tx_id, device_id, ip))"
    )
    boundaries = SliceBoundaries.sample(payments, ["payer_id"], ["ts", "tx_id"])
    usage = materialize(
        with_running_aggregates(
            payments,
            boundaries,
            once_per="tx_id",
            previous=RunningAggregate("max", device_ip_expr, Reach.BEFORE),
        )
        .groupBy("payer_id", "device_id", "ip")
        .agg(
            expr("count(*) AS n"),
            expr(
                "count_if(device_id <> previous.device_id AND ip <> previous.ip) AS switches"
            ),
        )
    )
    devices = usage.groupBy("device_id").agg(
        expr("min(payer_id) < max(payer_id) AS is_shared")
    )
    return (
        lookup(usage, devices.filter("is_shared"), "device_id")
        .groupBy("payer_id")
        .agg(
            expr("sum(n) AS n_payments"),
            expr("count(DISTINCT device_id) AS n_devices"),
            expr("count(DISTINCT ip) AS n_ips"),
            expr(
                "count(DISTINCT device_id) FILTER (WHERE is_shared) AS n_shared_devices"
            ),
            expr("sum(switches) AS n_switches"),
        )
    )


def tier_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments above the exact 99th percentile amount for their payer's risk tier and their payment rail."""
    tables = Tables(spark, data_dir)
    group_cols = ["risk_tier", "payment_system"]
    payments = tables.distinct(
        "payments", "payer_id", "payment_system", "amount"
    ).dropna(subset=["amount"])
    tiers = tables.payers("risk_tier")
    peers = lookup(payments, tiers, "payer_id")
    peers = materialize(
        peers.select(
            "tx_id",
            "payer_id",
            *[null_as(name, "unknown") for name in group_cols],
            "amount",
        )
    )

    ranked = with_running_aggregates(
        peers.groupBy(*group_cols, "amount").agg(expr("count(*) AS n_equal")),
        SliceBoundaries.sample(peers, group_cols, ["amount"]),
        last_position=RunningAggregate("sum", "n_equal"),
        n_peers=RunningAggregate("sum", "n_equal", Reach.WHOLE),
    )
    thresholds = ranked.filter(
        "(99 * n_peers + 99) DIV 100 BETWEEN last_position - n_equal + 1 AND last_position"
    )
    thresholds = materialize(
        thresholds.selectExpr(*group_cols, "amount AS amount_limit", "n_peers")
    )
    return (
        peers.join(thresholds, group_cols)
        .filter("amount > amount_limit")
        .select(*peers.columns, "amount_limit", "n_peers")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per payment rail and KYC status to calibrate the rules' amount thresholds."""
    tables = Tables(spark, data_dir)
    payments = tables.distinct(
        "payments", "payer_id", "payment_system", "amount"
    ).dropna(subset=["amount"])
    payers = tables.payers("kyc_verified")
    kyc_state = "CASE kyc_verified WHEN true THEN 'verified' WHEN false THEN 'unverified' ELSE 'unknown' END"
    quantiles = percentile_approx(
        "amount",
        [per_mille / 1000 for per_mille in _QUANTILES_PER_MILLE],
        _QUANTILE_ACCURACY,
    )
    return (
        lookup(payments, payers, "payer_id")
        .groupBy(null_as("payment_system"), expr(kyc_state).alias("kyc_state"))
        .agg(
            expr("count(*) AS n_payments"),
            map_from_arrays(lit(list(_QUANTILES_PER_MILLE)), quantiles).alias(
                "quantiles"
            ),
        )
        .selectExpr("*", "explode(quantiles) AS (per_mille, approx_amount)")
        .select(
            "payment_system", "kyc_state", "per_mille", "n_payments", "approx_amount"
        )
    )


def behaviour_drift_scores(
    spark: SparkSession, data_dir: str, recent_days: int = 14
) -> DataFrame:
    """Model each payer's typical payment sequence and score the drift from it over the last two weeks."""
    payments = Tables(spark, data_dir).read(
        "payments", "tx_id", "payer_id", "ts", "amount", "payment_system"
    )
    return compute_drift_scores(payments, recent_days)


def customer_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current payment with its payer's prior-year baseline to identify outlier amounts."""
    tables = Tables(spark, data_dir)
    history = tables.distinct(
        "payment_history", "payer_id", "amount", where="amount > 0"
    )
    return compare_to_baselines(
        tables.distinct("payments", "payer_id", "amount"), history
    )
