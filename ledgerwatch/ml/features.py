"""Feature engineering for the payment risk models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    log1p,
    monotonically_increasing_id,
)

from ledgerwatch.functions.columns import with_default_columns
from ledgerwatch.functions.times import (
    MICROS_PER_MINUTE,
    timestamp_sql,
    whole_days_between,
)
from ledgerwatch.operators.history import HistoryCount
from ledgerwatch.rules.facts import Sanctions, payment_facts
from ledgerwatch.rules.screening import SCREENING_FIELDS, build_screening_engine
from ledgerwatch.sources.scratch import materialize

# Feature names in model input order. SCORED_FEATURES appends the screening score.
FEATURES = (
    "amount",
    "log_amount",
    "hour",
    "is_kyc",
    "ps_neft",
    "ps_rtgs",
    "ps_upi",
    "is_round_1000",
    "days_dormant",
    "velocity_10m",
    "reversal_count",
)
SCORED_FEATURES = (*FEATURES, "det_score")

RAILS = ("NEFT", "RTGS", "UPI")
DEFAULT_RAIL = "UPI"
UNKNOWN_DORMANCY_DAYS = 999

# Default reference time for measuring dormancy. The system clock is never used.
DEFAULT_AS_OF = datetime(2025, 5, 1)

RECENT_PAYMENT_COUNT = HistoryCount(within=10 * MICROS_PER_MINUTE)
TOTAL_REVERSAL_COUNT = HistoryCount("lower(status) = 'reversed'")
HISTORY_AGGREGATES = (RECENT_PAYMENT_COUNT, TOTAL_REVERSAL_COUNT)

_INPUT_COLUMNS = (
    "tx_id",
    "ts",
    "payer_id",
    "amount",
    "payment_system",
    "status",
    "kyc_verified",
    "last_active",
    "score",
)


def feature_columns(as_of: datetime) -> list[Column]:
    """Return the ``FEATURES`` expressions, for use on ``payment_facts`` output with the ``HISTORY_AGGREGATES``."""
    days_dormant = whole_days_between("last_active", timestamp_sql(as_of))
    feature_exprs = {
        "amount": expr("DOUBLE(amount)"),
        "log_amount": log1p("amount"),
        "hour": expr("nvl(hour(ts), 0)"),
        "is_kyc": expr("INT(kyc_verified IS TRUE)"),
        **{
            f"ps_{rail.lower()}": expr(
                f"INT(nvl(payment_system, '{DEFAULT_RAIL}') = '{rail}')"
            )
            for rail in RAILS
        },
        "is_round_1000": expr("INT((amount % 1000 = 0) IS TRUE)"),
        "days_dormant": coalesce(days_dormant, lit(UNKNOWN_DORMANCY_DAYS)),
        "velocity_10m": RECENT_PAYMENT_COUNT.column,
        "reversal_count": TOTAL_REVERSAL_COUNT.column,
    }
    return [feature_exprs[name].alias(name) for name in FEATURES]


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the given features into an array of doubles."""
    return expr(f"array({', '.join(f'DOUBLE({name})' for name in features)})")


def build_features(
    records: DataFrame,
    profiles: DataFrame | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``tx_id``, ``ts``, ``SCORED_FEATURES`` and the ``keep`` columns per distinct payment or audit record.

    Only ``ts`` and ``payer_id`` are required. Other missing columns are treated as null. If ``tx_id`` is missing,
    each row gets a surrogate key and counts as a separate payment.
    """
    if "tx_id" not in records.columns:
        records = materialize(
            records.withColumn(
                "tx_id", format_string("%019d", monotonically_increasing_id())
            )
        )
    inputs = records.select(
        *[name for name in records.columns if name in (*_INPUT_COLUMNS, *keep)]
    )
    facts = with_default_columns(
        payment_facts(inputs, HISTORY_AGGREGATES, profiles), {"score": "0"}
    )
    return facts.select(
        "tx_id",
        "ts",
        *feature_columns(as_of),
        expr("DOUBLE(nvl(score, 0)) AS det_score"),
        *keep,
    )


def build_features_for_payments(records: DataFrame, tx_ids: Sequence[str]) -> DataFrame:
    """Run ``build_features`` for a small list of payments, reading only their payers' histories."""
    is_requested = col("tx_id").isin(list(tx_ids))
    payer_ids = [
        row.payer_id
        for row in records.filter(is_requested).select("payer_id").distinct().collect()
    ]
    return build_features(records.filter(col("payer_id").isin(payer_ids))).filter(
        is_requested
    )


def build_screened_features(
    payments: DataFrame,
    profiles: DataFrame,
    sanctions: Sanctions,
    as_of: datetime = DEFAULT_AS_OF,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the same features as ``build_features``, screening the payments in the same pass for ``det_score``.

    ``keep`` may also include payer fact columns and the screening outputs ``score``, ``flag`` and ``rules``.
    """
    engine = build_screening_engine()
    facts = payment_facts(
        payments.select(*SCREENING_FIELDS),
        [*engine.history, *HISTORY_AGGREGATES],
        profiles,
        sanctions,
    )
    det_score = expr("DOUBLE(score) AS det_score")
    return engine.judge(facts).select(
        "tx_id", "ts", *feature_columns(as_of), det_score, *keep
    )
