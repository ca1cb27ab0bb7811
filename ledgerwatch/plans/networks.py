"""Network analysis of payment flows and shared devices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from ledgerwatch.functions.times import MICROS_PER_HOUR
from ledgerwatch.functions.verdicts import STR
from ledgerwatch.ml.labels import get_latest_reviews
from ledgerwatch.operators.diffusion import diffuse
from ledgerwatch.operators.flows import with_onward_transfers
from ledgerwatch.operators.graph import connected_components, find_nearest_targets
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables

# A sketch retains at most 2 ** 13 hashes. Counts are exact below that, with about 1.1% relative error above.
_SKETCH_BITS = 13


def _read_watchlist_ids(tables: Tables, name: str) -> DataFrame:
    return tables.read("watchlist", "entity_id").dropna().distinct().toDF(name)


def daily_fan_in_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily fan-out and fan-in, which indicate dispersal and collection of funds."""
    daily_pairs = (
        Tables(spark, data_dir)
        .distinct("payments", "ts", "payer_id", "beneficiary_id", "amount")
        .groupBy(expr("DATE(ts) AS tx_date"), "payer_id", "beneficiary_id")
        .agg(expr("count(*) AS n"), expr("nvl(sum(amount), 0) AS amount"))
    )
    unpivoted = daily_pairs.selectExpr(
        "*", "stack(2, payer_id, true, beneficiary_id, false) AS (party_id, sent)"
    )
    return (
        unpivoted.filter("party_id IS NOT NULL")
        .groupBy("tx_date", "party_id")
        .agg(
            expr("sum(IF(sent, n, 0)) AS n_sent"),
            expr("count_if(sent AND beneficiary_id IS NOT NULL) AS fan_out"),
            expr("sum(IF(sent, amount, 0)) AS amount_sent"),
            expr("sum(IF(sent, 0, n)) AS n_received"),
            expr("count_if(NOT sent) AS fan_in"),
            expr("sum(IF(sent, 0, amount)) AS amount_received"),
        )
    )


def rtgs_corridors(
    spark: SparkSession, data_dir: str, small_amount: float = 200000.0
) -> DataFrame:
    """Summarize each payer-to-beneficiary RTGS corridor, including the payer's risk tier and small-payment count."""
    tables = Tables(spark, data_dir)
    rtgs_filter = "payment_system = 'RTGS' AND beneficiary_id IS NOT NULL"
    payments = tables.distinct(
        "payments", "payer_id", "beneficiary_id", "amount", where=rtgs_filter
    )
    corridors = payments.groupBy("payer_id", "beneficiary_id").agg(
        expr("count(*) AS n_payments"),
        count_if(col("amount") < small_amount).alias("n_small"),
        expr("sum(amount) AS total_amount"),
        expr("max(amount) AS max_amount"),
    )
    tiers = tables.payers("risk_tier")
    payers = (
        payments.groupBy("payer_id")
        .agg(expr("count(*) AS n_of_payer"))
        .join(tiers, "payer_id", "left")
    )
    measures = (
        "n_payments",
        "n_small",
        "total_amount",
        "max_amount",
        "n_payments / n_of_payer AS payer_share",
    )
    return lookup(corridors, payers, "payer_id").selectExpr(
        "payer_id", "beneficiary_id", "risk_tier", *measures
    )


def estimate_counterparties(
    summaries: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Estimate distinct counterparties over a date range by merging daily sketches from ``approx_counterparties``."""
    if first_day:
        summaries = summaries.filter(col("tx_date") >= first_day)
    if last_day:
        summaries = summaries.filter(col("tx_date") <= last_day)
    return summaries.groupBy("party_id", "direction").agg(
        expr("sum(n_payments) AS n_payments"),
        expr(
            f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_BITS})) AS approx_counterparties"
        ),
    )


def approx_counterparties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write bounded-size daily summaries and use them to estimate each account's distinct counterparties.

    The summaries are theta sketches, whose estimate depends only on the set of counterparties and not on row order.
    """
    payments = Tables(spark, data_dir).distinct(
        "payments",
        "ts",
        "payer_id",
        "beneficiary_id",
        where="beneficiary_id IS NOT NULL",
    )
    unpivot = "stack(2, payer_id, 'out', beneficiary_id, beneficiary_id, 'in', payer_id) AS (party_id, direction, other)"
    summaries = (
        payments.selectExpr("DATE(ts) AS tx_date", unpivot)
        .groupBy("party_id", "direction", "tx_date")
        .agg(
            expr("count(*) AS n_payments"),
            expr(f"theta_sketch_agg(xxhash64(other), {_SKETCH_BITS}) AS sketch"),
        )
        .sortWithinPartitions("tx_date")
    )
    return estimate_counterparties(
        Outputs(spark, out_dir).publish("counterparty_summaries.parquet", summaries)
    )


def linked_payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payers linked directly or transitively by shared devices, so they can be investigated together.

    Each device's payers link to a single anchor payer, which avoids a quadratic edge count for widely shared devices.
    """
    tables = Tables(spark, data_dir)
    payer_devices = materialize(
        tables.read("payments", "payer_id", "device_id").distinct()
    )
    anchors = (
        payer_devices.filter("device_id <> ''")
        .groupBy("device_id")
        .agg(expr("min(payer_id) AS anchor"))
    )
    edges = lookup(payer_devices, anchors, "device_id", "inner").selectExpr(
        "payer_id AS a", "anchor AS b"
    )
    members = materialize(
        payer_devices.select("payer_id")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "payer_id"),
            "payer_id",
            "left",
        )
        .join(
            _read_watchlist_ids(tables, "payer_id").withColumn("listed", lit(True)),
            "payer_id",
            "left",
        )
        .withColumn("leader", coalesce("leader", "payer_id"))
    )
    groups = members.groupBy("leader").agg(
        expr("min(payer_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("count(listed) AS n_listed"),
    )
    return lookup(members, groups, "leader").select(
        "payer_id", "group_id", "group_size", "n_listed"
    )


def watchlist_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in payment hops, from each payer to a watchlisted entity."""
    tables = Tables(spark, data_dir)
    edges = materialize(
        tables.read("payments", "payer_id", "beneficiary_id")
        .distinct()
        .toDF("source", "destination")
    )
    nearest_targets = find_nearest_targets(edges, _read_watchlist_ids(tables, "node"))
    payers = nearest_targets.join(
        edges.selectExpr("source AS node").distinct(), "node", "left_semi"
    )
    return payers.selectExpr("node AS payer_id", "hops", "target AS nearest_listed_id")


def network_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from watchlisted and reported accounts to their counterparties, weighted by payment amount.

    A party's own risk is 1 if watchlisted, otherwise the fraction of its payments reported after review. Network risk
    averages its own risk and the weighted mean of its neighbours' network risks, with a tolerance of 0.005% or 5e-10.
    """
    tables = Tables(spark, data_dir)
    corridors = materialize(
        tables.by_payment("payments", "payer_id", "beneficiary_id", "amount")
        .join(get_latest_reviews(tables.read("review_flags")), "tx_id", "left")
        .groupBy("payer_id", "beneficiary_id")
        .agg(
            count("*").alias("n"),
            count_if(col("review_flag") == STR).alias("n_reported"),
            expr("sum(IF(amount > 0, amount, NULL)) AS weight"),
        )
    )
    unpivoted = corridors.selectExpr(
        "*",
        "stack(2, payer_id, beneficiary_id, nullif(beneficiary_id, payer_id), payer_id) AS (node, neighbour)",
    ).filter("node IS NOT NULL")
    parties = (
        unpivoted.groupBy("node")
        .agg(expr("sum(n_reported) / sum(n) AS reported"))
        .join(
            _read_watchlist_ids(tables, "node").withColumn("listed", lit(1.0)),
            "node",
            "left",
        )
        .selectExpr("node", "nvl(listed, reported) AS own")
    )
    valid_edges = unpivoted.filter("node <> neighbour AND weight > 0")
    edges = materialize(
        valid_edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )
    return diffuse(
        parties, edges, relative_error=5e-5, absolute_error=5e-10
    ).selectExpr(
        "node AS party_id",
        "n_neighbours",
        "own AS own_risk",
        "least(greatest(value, 0), 1) AS network_risk",
    )


def pass_through_flows(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Compare each transfer with its recipient's outflows in the next ``hours``, to detect mules and rapid dispersal.

    A transfer is a payment of a positive amount to another party that was neither blocked nor reversed.
    """
    is_transfer = "amount > 0 AND beneficiary_id <> payer_id AND (status IS NULL OR status NOT IN ('blocked', 'reversed'))"
    cols = ("tx_id", "ts", "payer_id")
    transfers = (
        Tables(spark, data_dir)
        .read("payments", *cols, "beneficiary_id", "amount", where=is_transfer)
        .dropna()
    )
    measures = (
        "n_onward",
        "n_beneficiaries",
        "amount_out",
        "amount_out / amount AS out_ratio",
    )
    return with_onward_transfers(transfers, hours * MICROS_PER_HOUR).selectExpr(
        *cols,
        "beneficiary_id AS account_id",
        "amount AS amount_in",
        *measures,
        "first_onward_tx_id",
        "gap_micros",
    )
