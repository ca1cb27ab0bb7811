"""Jobs that run the configurable rule engine over the payments table."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from ledgerwatch import reports
from ledgerwatch.functions.times import MICROS_PER_HOUR
from ledgerwatch.functions.verdicts import CANDIDATE_FLAGS
from ledgerwatch.operators.episodes import with_episodes
from ledgerwatch.operators.running import with_position
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.rules import (
    BUILTIN_RULES,
    DEFAULT_CONFIG_PATH,
    Check,
    RuleConfig,
    RuleEngine,
    RuleRegistry,
    candidates,
    id_ends_with,
    payment_facts,
)
from ledgerwatch.rules.facts import PAYMENT_FIELDS
from ledgerwatch.rules.incremental import IncrementalAudit
from ledgerwatch.sources import outputs
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize, materialize_and_measure
from ledgerwatch.sources.tables import Tables

# Each configuration adds expressions to the query plan, so cap the batch size to keep the plan small.
CONFIGS_PER_PASS = 100

_SINGLE_PAYMENT_RULES = (
    "high_value",
    "non_kyc_large",
    "rtgs_small",
    "time_of_day",
    "round_number",
)


def _build_facts(tables: Tables, *engines: RuleEngine) -> DataFrame:
    history = [count for engine in engines for count in engine.history]
    payments = tables.read("payments", *PAYMENT_FIELDS)
    return payment_facts(
        payments, history, tables.read("payer_profiles"), tables.read("watchlist")
    )


def publish_audit(audit: DataFrame, out: Outputs) -> DataFrame:
    """Write audit records as JSON Lines, candidates as CSV and the row counts of both, and return the records."""
    n_candidates = count_if(col("flag").isin(*CANDIDATE_FLAGS))
    audit, counts = materialize_and_measure(
        audit, audits=F.count("*"), candidates=n_candidates
    )
    out.write_all({outputs.RULE_AUDIT: audit, outputs.CANDIDATES: candidates(audit)})
    out.write_counts("rule_audit_counts.json", counts)
    return audit


def rule_engine_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_path: str = DEFAULT_CONFIG_PATH,
) -> DataFrame:
    """Score every payment with the configured rules, and write the full audit trail and the candidate list."""
    engine = RuleEngine(RuleConfig.from_yaml(config_path))
    audit = publish_audit(
        engine.audit_records(_build_facts(Tables(spark, data_dir), engine)),
        Outputs(spark, out_dir),
    )
    return audit.selectExpr(
        "tx_id",
        "ts",
        "payer_id",
        "beneficiary_id",
        "score",
        "flag",
        "rules_triggered.name AS rules",
    )


def row_rule_details(
    spark: SparkSession, data_dir: str, config_path: str = DEFAULT_CONFIG_PATH
) -> DataFrame:
    """List every hit of the five single-payment rules, with its reason and evidence for auditing."""
    tables = Tables(spark, data_dir)
    engine = RuleEngine(RuleConfig.from_yaml(config_path)).only(_SINGLE_PAYMENT_RULES)
    payments = tables.read(
        "payments", "tx_id", "ts", "payer_id", "amount", "payment_system"
    )
    hits = payment_facts(payments, profiles=tables.read("payer_profiles")).select(
        "tx_id", inline(engine.hits())
    )
    evidence_expr = "map_values(CAST(metadata AS map<string, double>))[0] AS evidence"
    return hits.selectExpr(
        "tx_id", "name AS rule_name", "score", "reason", evidence_expr
    )


def incremental_rule_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    earlier_runs: Sequence[datetime] = (datetime(2025, 4, 1),),
    config_path: str = DEFAULT_CONFIG_PATH,
) -> DataFrame:
    """Incrementally update a stored audit table, rescoring payments whose history changed due to late arrivals.

    Runs once for the payments received before each cutoff in ``earlier_runs``, then once for all remaining payments.
    """
    tables = Tables(spark, data_dir)
    audit = IncrementalAudit(
        Outputs(spark, out_dir).folder / "audit_table",
        RuleEngine(RuleConfig.from_yaml(config_path)),
        tables.read("payer_profiles"),
        tables.read("watchlist"),
    )
    for received_before in (*earlier_runs, None):
        audit.run(
            tables.read("payments", *PAYMENT_FIELDS, "received_at"), received_before
        )
    return audit.table.read().withColumn("revised", expr("score <> first_score"))


def _tier_mismatch_check(risk_tier: str = "high", min_amount: float = 10000.0) -> Check:
    condition = (col("risk_tier") == risk_tier) & (col("amount") >= min_amount)
    return Check(
        condition,
        f"{risk_tier}-risk payer sent {min_amount} or more",
        {"amount": col("amount")},
    )


def plugin_rule_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments with a custom rule and a custom sanctions check alongside built-in rules.

    Use this job as a template for extending the engine. Its configuration also includes an unregistered rule, a
    negative weight and a zero weight.
    """
    registry = RuleRegistry(inherit=BUILTIN_RULES)
    registry.register("tier_mismatch", weight=45)(_tier_mismatch_check)
    rules = {
        "tier_mismatch": {"weight": 45},
        "geo_mismatch": {"weight": 500},
        "sanctions": {},
        "round_number": {"weight": -10},
        "high_value": {"weight": 0},
    }
    tables = Tables(spark, data_dir)
    engine = RuleEngine(RuleConfig(rules, "rules-with-plugin"), registry)
    payments = tables.read("payments", "tx_id", "payer_id", "beneficiary_id", "amount")
    scored = engine.evaluate(
        payments, tables.read("payer_profiles"), sanctions=id_ends_with("7")
    )
    return scored.select("tx_id", "score", "flag", "rules")


def _replay_configs(
    tables: Tables, baseline_engine: RuleEngine, configs: Sequence[RuleConfig]
) -> DataFrame:
    engines = {
        f"score_{index}": RuleEngine(config) for index, config in enumerate(configs)
    }
    scores = {
        "score": baseline_engine.score(),
        **{score_col: engine.score() for score_col, engine in engines.items()},
    }
    outcomes = [
        struct(
            lit(engine.config.version),
            engine.flag(score_col),
            col(score_col).alias("score"),
        )
        for score_col, engine in engines.items()
    ]
    outcome_expr = inline(
        array(*outcomes).cast(
            "array<struct<config_version string, flag string, score int>>"
        )
    )
    return (
        _build_facts(tables, baseline_engine, *engines.values())
        .withColumns(scores)
        .select("payer_id", baseline_engine.flag().alias("default_flag"), outcome_expr)
        .groupBy("config_version", "default_flag", "flag")
        .agg(
            expr("count(*) AS n_payments"),
            expr("count(DISTINCT payer_id) AS n_payers"),
            expr("sum(score) AS score_sum"),
        )
    )


def config_backtest(
    spark: SparkSession, data_dir: str, config_path: str = DEFAULT_CONFIG_PATH
) -> DataFrame:
    """Replay all payments under every stored configuration, and compare the flags with the baseline configuration's.

    Each pass evaluates up to 100 configurations and computes their shared history counts once.
    """
    tables = Tables(spark, data_dir)
    baseline = RuleEngine(RuleConfig.from_yaml(config_path))
    batches = batched(
        RuleConfig.all_from_table(tables.read("rule_configs")), CONFIGS_PER_PASS
    )
    initial = _replay_configs(tables, baseline, next(batches, ()))
    return reduce(
        DataFrame.union,
        (materialize(_replay_configs(tables, baseline, batch)) for batch in batches),
        initial,
    )


def alert_case_queue(
    spark: SparkSession,
    data_dir: str,
    hours: int = 24,
    config_path: str = DEFAULT_CONFIG_PATH,
) -> DataFrame:
    """Sessionize each payer's rule alerts into cases, and rank the cases by descending severity.

    Consecutive alerts belong to the same case if they are at most ``hours`` apart.
    """
    engine = RuleEngine(RuleConfig.from_yaml(config_path))
    alerts = engine.judge(_build_facts(Tables(spark, data_dir), engine)).filter(
        col("flag").isin(*CANDIDATE_FLAGS)
    )
    alerts = materialize(
        alerts.select("tx_id", "payer_id", "ts", "amount", "score", "rules")
    )
    episodes = with_episodes(alerts, hours * MICROS_PER_HOUR + 1).groupBy(
        expr("episode.id AS case_id"), "payer_id"
    )
    cases = materialize(episodes.agg(*engine.case_aggregates()))
    ranked = cases.withColumns(
        {"mildness": -col("max_score"), "brevity": -col("n_alerts")}
    )
    return with_position(
        ranked, SliceBoundaries.sample(ranked, [], ["mildness", "brevity", "case_id"])
    ).select(
        *cases.columns[:-1],
        engine.flag("max_score").alias("flag"),
        "rules",
        expr("position AS priority"),
    )


def rule_indicator_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_path: str = DEFAULT_CONFIG_PATH,
) -> DataFrame:
    """Log a 0/1 indicator column per rule for every payment, then sum the indicator columns in the stored log."""
    engine = RuleEngine(RuleConfig.from_yaml(config_path))
    indicators = [
        when(rule.check.fires, 1)
        .otherwise(0)
        .alias(reports.INDICATOR_PREFIX + rule.name)
        for rule in engine.rules
    ]
    version = lit(engine.config.version).alias("rule_config_version")
    indicator_log = _build_facts(Tables(spark, data_dir), engine).select(
        "tx_id", version, *indicators
    )
    return reports.compute_indicator_totals(
        Outputs(spark, out_dir).publish("rule_indicators.parquet", indicator_log)
    )
