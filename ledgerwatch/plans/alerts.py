"""Alert jobs, each listing the payments or payers that match one suspicious pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerwatch.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    micros_between,
    whole_days_between,
)
from ledgerwatch.operators.episodes import with_episodes
from ledgerwatch.operators.history import HistoryCount, with_history_counts
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.running import (
    Reach,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.rules import Check, builtin, payment_facts
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables


def _alerts(
    payments: DataFrame,
    check: Check,
    evidence_col: str,
    profiles: DataFrame | None = None,
) -> DataFrame:
    (evidence,) = check.evidence.values()
    hits = payment_facts(payments, check.history, profiles).filter(check.fires)
    return hits.select(
        *payments.columns, evidence.alias(evidence_col), check.reason.alias("reason")
    )


def velocity_alerts(
    spark: SparkSession, data_dir: str, minutes: int = 10, min_count: int = 5
) -> DataFrame:
    """Find payments that are at least their payer's fifth within ten minutes."""
    payments = Tables(spark, data_dir).read("payments", "tx_id", "payer_id", "ts")
    return _alerts(payments, builtin.velocity(minutes, min_count), "n_recent")


def structuring_alerts(
    spark: SparkSession,
    data_dir: str,
    hours: int = 24,
    min_count: int = 6,
    small_amount: float = 20000.0,
) -> DataFrame:
    """Find sums split into many small payments to one beneficiary within a day."""
    columns = ("tx_id", "payer_id", "beneficiary_id", "ts", "amount")
    payments = Tables(spark, data_dir).read(
        "payments", *columns, where="beneficiary_id IS NOT NULL"
    )
    return _alerts(
        payments, builtin.structuring(hours, min_count, small_amount), "n_small"
    ).drop("amount")


def reversal_loop_alerts(
    spark: SparkSession, data_dir: str, min_count: int = 4
) -> DataFrame:
    """Find payments whose payer has many reversals among their last twenty payments."""
    payments = Tables(spark, data_dir).read(
        "payments", "tx_id", "payer_id", "ts", "status"
    )
    alerts = _alerts(payments, builtin.reversal_loop(min_count), "n_reversed")
    return alerts.drop("status").withColumn("n_reversed", expr("INT(n_reversed)"))


def dormant_spike_alerts(
    spark: SparkSession, data_dir: str, min_days: int = 90, amount_limit: float = 5000.0
) -> DataFrame:
    """Find large payments from accounts whose last recorded activity was at least 90 days earlier."""
    tables = Tables(spark, data_dir)
    payments = tables.read(
        "payments",
        "tx_id",
        "payer_id",
        "ts",
        "amount",
        where=col("amount") > amount_limit,
    )
    check = builtin.dormant_spike(min_days, amount_limit)
    return _alerts(payments, check, "days_dormant", tables.read("payer_profiles"))


def reactivation_bursts(
    spark: SparkSession, data_dir: str, silent_days: int = 14, min_count: int = 3
) -> DataFrame:
    """Find payments that are at least their payer's third within a day of reactivating after two inactive weeks.

    Unlike the dormancy rule, this derives inactivity from the payments, so a stale profile cannot cause missed or
    false alerts.
    """
    payments = Tables(spark, data_dir).read("payments", "tx_id", "payer_id", "ts")
    is_burst = f"episode.gap IS NOT NULL AND at - episode.at <= {MICROS_PER_DAY} AND n_in_episode >= {min_count}"
    bursts = with_episodes(payments, silent_days * MICROS_PER_DAY).filter(is_burst)
    return bursts.selectExpr(
        *payments.columns, "n_in_episode AS n_in_day", "episode.n_earlier"
    )


def dormancy_returns(
    spark: SparkSession, data_dir: str, silent_days: int = 90
) -> DataFrame:
    """List reactivations after 90 inactive days in last year's payments, with the first day's count and total."""
    payments = Tables(spark, data_dir).read(
        "payment_history", "payment_id", "payer_id", "ts", "amount"
    )
    episodes = with_episodes(payments, silent_days * MICROS_PER_DAY, "payment_id")
    inactive_days = expr(f"episode.gap DIV {MICROS_PER_DAY} AS silent_days")
    return (
        episodes.filter(
            f"episode.gap IS NOT NULL AND at - episode.at <= {MICROS_PER_DAY}"
        )
        .groupBy(
            expr("episode.id AS payment_id"),
            "payer_id",
            expr("episode.ts AS ts"),
            inactive_days,
        )
        .agg(expr("count(*) AS n_first_day"), expr("sum(amount) AS amount_first_day"))
    )


def young_account_alerts(
    spark: SparkSession, data_dir: str, max_days: int = 90, min_amount: float = 10000.0
) -> DataFrame:
    """Find large payments from accounts under 90 days old, including payments that predate account creation."""
    tables = Tables(spark, data_dir)
    payments = tables.read(
        "payments",
        "tx_id",
        "payer_id",
        "ts",
        "amount",
        where=col("amount") >= min_amount,
    )
    payers = tables.payers("created_at", "kyc_verified")
    return (
        lookup(payments.dropna(), payers, "payer_id", "inner")
        .select(
            *payments.columns,
            whole_days_between("created_at", "ts").alias("account_days"),
            "kyc_verified",
        )
        .filter(col("account_days") < max_days)
        .distinct()
    )


def arrival_order_velocity(
    spark: SparkSession, data_dir: str, minutes: int = 10, min_count: int = 5
) -> DataFrame:
    """Find the velocity alerts that an engine processing payments in arrival order would miss or falsely raise.

    Such an engine keeps a FIFO queue and evicts expired payments only from the head, so an entry stays until all
    earlier entries are evicted. This is equivalent to a time window over the payer's running maximum ``ts`` in
    arrival order.
    """
    payments = Tables(spark, data_dir).read(
        "payments", "tx_id", "payer_id", "ts", "received_at"
    )
    recent_count = HistoryCount(within=minutes * MICROS_PER_MINUTE)
    arrival_order = ("received_at", "tx_id")
    boundaries = SliceBoundaries.sample(payments, ["payer_id"], arrival_order)
    with_max_ts = materialize(
        with_running_aggregates(
            payments, boundaries, once_per="tx_id", clock=RunningAggregate("max", "ts")
        ).drop("ts")
    )

    by_arrival = with_history_counts(
        with_max_ts, [recent_count], time="clock", ties=arrival_order
    )
    by_event_time = with_history_counts(payments.drop("received_at"), [recent_count])
    return (
        by_arrival.selectExpr(
            "tx_id", "payer_id", f"{recent_count.name} AS arrival_count"
        )
        .join(
            by_event_time.selectExpr("tx_id", f"{recent_count.name} AS event_count"),
            "tx_id",
        )
        .filter(f"(arrival_count >= {min_count}) <> (event_count >= {min_count})")
        .withColumn(
            "outcome", expr(f"IF(event_count >= {min_count}, 'missed', 'spurious')")
        )
    )


def just_below_threshold(
    spark: SparkSession, data_dir: str, trigger: float = 100000.0
) -> DataFrame:
    """Find payers with two or more UPI payments on one day that are up to 10% below the high-value threshold."""
    is_just_below = f"payment_system = 'UPI' AND amount >= {trigger * 9 / 10}D AND amount < {float(trigger)}D"
    return (
        Tables(spark, data_dir)
        .distinct(
            "payments",
            "payer_id",
            "beneficiary_id",
            "ts",
            "amount",
            where=is_just_below,
        )
        .groupBy("payer_id", expr("DATE(ts) AS tx_date"))
        .agg(
            expr("count(*) AS n_payments"),
            expr("sum(amount) AS total_amount"),
            expr("count(DISTINCT beneficiary_id) AS n_beneficiaries"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
        .filter("n_payments >= 2")
    )


def quick_reversal_pairs(
    spark: SparkSession, data_dir: str, minutes: int = 10
) -> DataFrame:
    """Match each reversal to the latest payment with the same parties and amount in the preceding ten minutes."""
    match_keys = ["payer_id", "beneficiary_id", "amount"]
    payments = (
        Tables(spark, data_dir)
        .read("payments", "tx_id", "ts", "status", *match_keys)
        .dropna(subset=match_keys)
    )
    boundaries = SliceBoundaries.sample(payments, match_keys, ["ts", "tx_id"])
    last_original = RunningAggregate(
        "max", "IF(status <=> 'reversed', NULL, struct(ts, tx_id))", Reach.BEFORE
    )
    return (
        with_running_aggregates(
            payments, boundaries, once_per="tx_id", original=last_original
        )
        .withColumn("gap_micros", micros_between("original.ts", "ts"))
        .filter(f"status = 'reversed' AND gap_micros <= {minutes * MICROS_PER_MINUTE}")
        .selectExpr(
            "tx_id AS reversal_tx_id",
            "original.tx_id AS original_tx_id",
            *match_keys,
            "gap_micros",
        )
    )
