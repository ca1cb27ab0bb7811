"""Rule engine that compiles a configuration into column expressions."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from copy import copy
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerwatch.functions.verdicts import (
    CANDIDATE_FLAGS,
    HIGH_RISK,
    LOW,
    MEDIUM,
    STR,
    label_by_cutoffs,
)
from ledgerwatch.operators.history import HistoryCount
from ledgerwatch.rules.builtin import BUILTIN_RULES
from ledgerwatch.rules.config import RuleConfig
from ledgerwatch.rules.evidence import to_evidence_variant
from ledgerwatch.rules.facts import PAYMENT_FIELDS, Sanctions, payment_facts
from ledgerwatch.rules.registry import Rule, RuleRegistry

log = logging.getLogger(__name__)

ENGINE_VERSION = "ledgerwatch-rules-v1"
CANDIDATE_FIELDS = (
    "tx_id",
    "ts",
    "payer_id",
    "beneficiary_id",
    "amount",
    "flag",
    "score",
)

_HITS_TYPE = "array<struct<name string, score int, reason string, metadata variant>>"


def _build_hit_struct(rule: Rule) -> Column:
    return struct(
        lit(rule.name).alias("name"),
        lit(rule.weight).alias("score"),
        lit(rule.check.reason).alias("reason"),
        to_evidence_variant(rule.check.evidence).alias("metadata"),
    )


class RuleEngine:
    """Scores payments by summing the weights of triggered rules.

    Every triggered rule contributes to the score, but only those with a positive weight are listed as hits. Configured
    rules that are not in the registry are skipped.
    """

    def __init__(
        self, config: RuleConfig | None = None, registry: RuleRegistry = BUILTIN_RULES
    ):
        self.config = config or RuleConfig.from_yaml()
        self.rules = [
            registry.configure(name, params)
            for name, params in self.config.rules.items()
            if name in registry
        ]
        if unknown_rules := [
            name for name in self.config.rules if name not in registry
        ]:
            log.warning(
                "configuration %s: skipping unknown rules %s",
                self.config.version,
                unknown_rules,
            )

    def only(self, names: Iterable[str]) -> RuleEngine:
        """Return a copy of this engine restricted to the named rules."""
        names, filtered_engine = set(names), copy(self)
        filtered_engine.rules = [rule for rule in self.rules if rule.name in names]
        return filtered_engine

    @property
    def history(self) -> list[HistoryCount]:
        """The history counts required by the rules."""
        return [count for rule in self.rules for count in rule.check.history]

    def score(self) -> Column:
        """Return the sum of the triggered rules' weights."""
        return reduce(
            add,
            [when(rule.check.fires, rule.weight).otherwise(0) for rule in self.rules],
            lit(0),
        )

    def flag(self, score_col: str = "score") -> Column:
        """Map ``score_col`` to a flag using the configured thresholds."""
        thresholds = (
            self.config.str_threshold,
            self.config.high_risk_threshold,
            self.config.medium_threshold,
        )
        return label_by_cutoffs(
            col(score_col),
            list(zip(thresholds, (STR, HIGH_RISK, MEDIUM), strict=True)),
            LOW,
        )

    def hit_names(self) -> Column:
        """Return an array with the rule name of each hit, in rule order."""
        names = [
            when(rule.check.fires, rule.name) for rule in self.rules if rule.weight > 0
        ]
        return array_compact(array(*names).cast("array<string>"))

    def hits(self) -> Column:
        """Return an array of hit structs (name, score, reason and evidence), in rule order."""
        hits = [
            when(rule.check.fires, _build_hit_struct(rule))
            for rule in self.rules
            if rule.weight > 0
        ]
        return array_compact(array(*hits).cast(_HITS_TYPE))

    def case_aggregates(self) -> list[Column]:
        """Return case aggregates of scored payments: time range, count, total amount, max score, sorted ``rules``."""
        triggered = [
            when(bool_or(array_contains("rules", rule.name)), rule.name)
            for rule in self.rules
        ]
        return [
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
            expr("count(*) AS n_alerts"),
            expr("sum(amount) AS total_amount"),
            expr("max(score) AS max_score"),
            sort_array(array_compact(array(*triggered).cast("array<string>"))).alias(
                "rules"
            ),
        ]

    def judge(self, facts: DataFrame) -> DataFrame:
        """Add ``score``, ``flag`` and the array of ``rules`` hit to the output of ``payment_facts``."""
        return facts.withColumns(
            {"score": self.score(), "rules": self.hit_names()}
        ).withColumn("flag", self.flag())

    def audit_records(self, facts: DataFrame) -> DataFrame:
        """Build full audit records from the output of ``payment_facts``."""
        return facts.withColumn("score", self.score()).select(
            *PAYMENT_FIELDS,
            "kyc_verified",
            "score",
            self.flag().alias("flag"),
            self.hits().alias("rules_triggered"),
            lit(self.config.version).alias("rule_config_version"),
            lit(ENGINE_VERSION).alias("engine_version"),
        )

    def evaluate(
        self,
        payments: DataFrame,
        profiles: DataFrame | None = None,
        sanctions: Sanctions = None,
    ) -> DataFrame:
        """Return each distinct payment with its facts, ``score``, ``flag`` and ``rules``."""
        return self.judge(payment_facts(payments, self.history, profiles, sanctions))

    def audit(
        self,
        payments: DataFrame,
        profiles: DataFrame | None = None,
        sanctions: Sanctions = None,
    ) -> DataFrame:
        """Return one full audit record per distinct payment."""
        return self.audit_records(
            payment_facts(payments, self.history, profiles, sanctions)
        )


def candidates(audit: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return the audit records flagged for analyst review, with only the summary fields and ``extra_columns``."""
    return audit.filter(col("flag").isin(*CANDIDATE_FLAGS)).select(
        *CANDIDATE_FIELDS, *extra_columns
    )
