"""The ten built-in suspicious activity rules. Parameter names are also the configuration keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, try_mod

from ledgerwatch.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    whole_days_between,
)
from ledgerwatch.operators.history import HistoryCount
from ledgerwatch.rules.registry import Check, RuleRegistry

BUILTIN_RULES = RuleRegistry()

# Number of most recent payments per payer that the reversal rule checks.
REVERSAL_LOOKBACK = 20


def _concat_text(*parts: str | Column) -> Column:
    return concat_ws("", *map(lit, parts))


@BUILTIN_RULES.register("high_value", weight=80)
def high_value(high_value_threshold: float = 100000.0) -> Check:
    """Flag payments at or above the high-value threshold."""
    amount = col("amount")
    return Check(
        amount >= high_value_threshold,
        f"amount >= {high_value_threshold}",
        {"amount": amount},
    )


@BUILTIN_RULES.register("non_kyc_large", weight=70)
def non_kyc_large(non_kyc_amount_threshold: float = 10000.0) -> Check:
    """Flag large payments from payers who are not KYC-verified. A null KYC status is treated as verified."""
    amount = col("amount")
    condition = expr("NOT kyc_verified") & (amount >= non_kyc_amount_threshold)
    return Check(
        condition, f"non-KYC amount >= {non_kyc_amount_threshold}", {"amount": amount}
    )


@BUILTIN_RULES.register("rtgs_small", weight=30)
def rtgs_small(rtgs_minimum_indicator: float = 200000.0) -> Check:
    """Flag small payments sent over RTGS, which is intended for high-value transfers."""
    amount = col("amount")
    condition = expr("payment_system = 'RTGS'") & (amount < rtgs_minimum_indicator)
    return Check(condition, "RTGS used for unusually small amount", {"amount": amount})


@BUILTIN_RULES.register("sanctions", weight=100)
def sanctions() -> Check:
    """Flag payments where either party is sanctioned or a politically exposed person (PEP)."""
    return Check(col("sanctioned"), "sanctions/pep_hit")


@BUILTIN_RULES.register("velocity", weight=40)
def velocity(
    velocity_count_window_minutes: float = 10, velocity_tx_count_threshold: float = 5
) -> Check:
    """Flag payments where the payer's transaction count in the lookback window reaches the threshold."""
    tx_count = HistoryCount(within=velocity_count_window_minutes * MICROS_PER_MINUTE)
    reason = _concat_text(tx_count.column, f" txs in {velocity_count_window_minutes}m")
    return Check(
        tx_count.column >= velocity_tx_count_threshold,
        reason,
        {"count": tx_count.column},
        (tx_count,),
    )


@BUILTIN_RULES.register("structuring", weight=50)
def structuring(
    structuring_window_hours: float = 24,
    structuring_split_count: float = 6,
    structuring_small_amount: float = 20000,
) -> Check:
    """Detect repeated small payments from a payer to the same beneficiary. The current payment need not be small."""
    small_count = HistoryCount(
        f"amount <= DOUBLE('{float(structuring_small_amount)}')",
        within=structuring_window_hours * MICROS_PER_HOUR,
        same=("beneficiary_id",),
    )
    reason = _concat_text(
        small_count.column,
        " small txs to ",
        col("beneficiary_id"),
        f" in {structuring_window_hours}h",
    )
    condition = expr("beneficiary_id IS NOT NULL") & (
        small_count.column >= structuring_split_count
    )
    return Check(condition, reason, {"count": small_count.column}, (small_count,))


@BUILTIN_RULES.register("dormant_spike", weight=45)
def dormant_spike(
    dormant_spike_days: float = 90, dormant_trigger_amount: float = 5000
) -> Check:
    """Flag large payments from dormant accounts."""
    days_dormant = whole_days_between("last_active", "ts")
    condition = (col("amount") > dormant_trigger_amount) & (
        days_dormant >= dormant_spike_days
    )
    return Check(
        condition,
        _concat_text("dormant ", days_dormant, " days then spike"),
        {"days_dormant": days_dormant},
    )


@BUILTIN_RULES.register("time_of_day", weight=20)
def time_of_day(
    unusual_start_hour: float = 0,
    unusual_end_hour: float = 5,
    time_of_day_min_amount: float = 1000,
) -> Check:
    """Flag payments made at unusual hours. Both bounds are inclusive, and the range does not wrap around midnight."""
    hour = F.hour("ts")
    condition = hour.between(unusual_start_hour, unusual_end_hour) & (
        col("amount") >= time_of_day_min_amount
    )
    return Check(condition, _concat_text("tx at unusual hour ", hour), {"hour": hour})


@BUILTIN_RULES.register("round_number", weight=15)
def round_number(round_multiple: float = 1000) -> Check:
    """Flag payments whose amount is an exact multiple of ``round_multiple``."""
    amount = col("amount")
    condition = try_mod(amount, lit(round_multiple)) == 0
    return Check(
        condition,
        f"round-number pattern multiple of {round_multiple}",
        {"amount": amount},
    )


@BUILTIN_RULES.register("reversal_loop", weight=60)
def reversal_loop(reversal_loop_count: float = 4) -> Check:
    """Detect repeated reversals among the payer's most recent payments."""
    reversals = HistoryCount("status = 'reversed'", among_last=REVERSAL_LOOKBACK)
    reason = _concat_text(reversals.column, " reversals in recent history")
    return Check(
        reversals.column >= reversal_loop_count,
        reason,
        {"rev_count": reversals.column},
        (reversals,),
    )
