"""First-line screening: applies a fixed set of checks and determines each payment's final status.

The screening score is used as the models' ``det_score`` feature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from ledgerwatch.rules import builtin
from ledgerwatch.rules.config import RuleConfig
from ledgerwatch.rules.engine import RuleEngine
from ledgerwatch.rules.facts import PAYMENT_FIELDS, Sanctions
from ledgerwatch.rules.registry import Check, RuleRegistry

SCREENING_FIELDS = (*PAYMENT_FIELDS, "ip")
MODEL_VERSION = "deterministic-v1"
RULES_VERSION = "screening-v1"

# Matches addresses whose last dot-separated segment is a number >= 240, with any number of digits.
_BAD_IP_PATTERN = r"(?:\A|\.) *+0*+(?:2[4-9]\d|[3-9]\d\d|\d{4,}+) *+\z"


def is_ip_ok() -> Column:
    """Return whether ``ip`` passes the reputation check. Null and unparseable addresses pass."""
    return coalesce(~col("ip").rlike(_BAD_IP_PATTERN), lit(True))


def settled_status() -> Column:
    """Return the post-screening ``status``. Payments with a false ``device_ok`` are blocked unless already reversed."""
    return expr(
        """CASE WHEN status = 'reversed' THEN status WHEN NOT device_ok THEN 'blocked'
                WHEN status = 'initiated' THEN 'completed' ELSE status END"""
    )


def _ip_reputation_check() -> Check:
    return Check(~is_ip_ok(), "address with a bad reputation")


def _small_payment_burst_check() -> Check:
    velocity = builtin.velocity(velocity_tx_count_threshold=6)
    return Check(
        velocity.fires & expr("amount < 20000"),
        velocity.reason,
        velocity.evidence,
        velocity.history,
    )


# Screening checks as (reason code, weight, definition), in reporting order.
_CHECKS = (
    ("ip_reputation", 90, _ip_reputation_check),
    ("high_absolute_value", 80, builtin.high_value),
    ("non_kyc_high_amount", 70, builtin.non_kyc_large),
    ("rtgs_unusual_small_amount", 30, builtin.rtgs_small),
    ("sanctions_hit", 100, builtin.sanctions),
    ("high_velocity", 40, builtin.velocity),
    ("structuring_suspected", 50, _small_payment_burst_check),
    ("dormant_account_spike", 45, builtin.dormant_spike),
    ("reversal_loop", 60, builtin.reversal_loop),
)


def build_screening_engine() -> RuleEngine:
    """Build a rule engine configured with the screening checks."""
    registry = RuleRegistry()
    for reason_code, weight, definition in _CHECKS:
        registry.register(reason_code, weight)(definition)
    return RuleEngine(
        RuleConfig({name: {} for name in registry.names}, RULES_VERSION), registry
    )


def screen_payments(
    payments: DataFrame, profiles: DataFrame | None = None, sanctions: Sanctions = None
) -> DataFrame:
    """Return one screening record per distinct payment, with ``has_profile`` as the last column."""
    scored_df = build_screening_engine().evaluate(
        payments.select(*SCREENING_FIELDS), profiles, sanctions
    )
    return (
        scored_df.withColumn("device_ok", is_ip_ok())
        .withColumn("status", settled_status())
        .selectExpr(
            *PAYMENT_FIELDS,
            "kyc_verified",
            "risk_tier",
            "device_ok",
            "ip",
            "score",
            "rules AS reasons",
            "flag",
            f"'{MODEL_VERSION}' AS model_version",
            f"'{RULES_VERSION}' AS rule_config_version",
            "last_active",
            "has_profile",
        )
    )
