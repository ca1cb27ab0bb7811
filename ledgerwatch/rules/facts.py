"""Enrich payments with the history, profile and sanctions columns that rules depend on."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from ledgerwatch.functions.columns import nan_as_null, with_default_columns
from ledgerwatch.operators.history import HistoryCount, with_history_counts
from ledgerwatch.operators.joins import lookup

# A watchlist with an ``entity_id`` column, or a predicate on an ID column, such as a pandas UDF.
Sanctions = DataFrame | Callable[[Column], Column] | None

PAYMENT_FIELDS = (
    "tx_id",
    "ts",
    "payer_id",
    "beneficiary_id",
    "amount",
    "payment_system",
    "status",
)

_OPTIONAL_FIELD_DEFAULTS = {
    "beneficiary_id": "STRING(NULL)",
    "amount": "DOUBLE(NULL)",
    "payment_system": "STRING(NULL)",
    "status": "STRING(NULL)",
}
_PAYER_FACT_DEFAULTS = {
    "kyc_verified": "BOOLEAN(NULL)",
    "risk_tier": "STRING(NULL)",
    "last_active": "CAST(NULL AS TIMESTAMP_NTZ)",
    "_profile_last_active": "CAST(NULL AS TIMESTAMP_NTZ)",
    "has_profile": "false",
    "_payer_listed": "false",
    "_beneficiary_listed": "false",
}


def id_ends_with(suffix: str) -> Callable[[Column], Column]:
    """Return a sanctions predicate that matches IDs ending in ``suffix``, for environments without a watchlist."""
    return lambda entity_id: entity_id.endswith(suffix)


def normalize_payment_fields(payments: DataFrame) -> DataFrame:
    """Add missing optional columns as nulls and convert NaN amounts to null."""
    return with_default_columns(payments, _OPTIONAL_FIELD_DEFAULTS).withColumn(
        "amount", nan_as_null("amount")
    )


def _build_watchlist_lookup(watchlist: DataFrame, party: str) -> DataFrame:
    ids = (
        watchlist.where("entity_id IS NOT NULL")
        .selectExpr(f"entity_id AS {party}_id")
        .distinct()
    )
    return ids.withColumn(f"_{party}_listed", lit(True))


def _build_payer_lookup(
    payment_cols: list[str], profiles: DataFrame | None, watchlist: DataFrame | None
) -> DataFrame | None:
    listed_payers = (
        None if watchlist is None else _build_watchlist_lookup(watchlist, "payer")
    )
    if profiles is None:
        return listed_payers
    payers = profiles.selectExpr(
        "customer_id AS payer_id",
        *[name for name in ("kyc_verified", "risk_tier") if name not in payment_cols],
        "last_active AS _profile_last_active",
        "true AS has_profile",
    )
    return (
        payers
        if listed_payers is None
        else payers.join(listed_payers, "payer_id", "full")
    )


def payment_facts(
    payments: DataFrame,
    history: Iterable[HistoryCount] = (),
    profiles: DataFrame | None = None,
    sanctions: Sanctions = None,
    has_duplicates: bool = True,
) -> DataFrame:
    """Add the ``history`` counts, ``kyc_verified``, ``risk_tier``, ``last_active``, ``has_profile`` and ``sanctioned``.

    If ``payments`` has ``kyc_verified`` or ``risk_tier`` columns, they take precedence over the profile's. Its
    ``last_active`` takes precedence only when non-null. If ``sanctions`` is None, ``sanctioned`` is always false.

    Rows are deduplicated. If the input is already deduplicated, set ``has_duplicates`` to False to avoid a shuffle.
    """
    history = list(history)
    watchlist = sanctions if isinstance(sanctions, DataFrame) else None
    payer_lookup = _build_payer_lookup(payments.columns, profiles, watchlist)

    facts = normalize_payment_fields(payments)
    if history:
        facts = with_history_counts(facts, history, payer_lookup)
    else:
        facts = facts.distinct() if has_duplicates else facts
        facts = (
            facts if payer_lookup is None else lookup(facts, payer_lookup, "payer_id")
        )

    if watchlist is not None:
        facts = lookup(
            facts, _build_watchlist_lookup(watchlist, "beneficiary"), "beneficiary_id"
        )
    elif sanctions is not None:
        parties = ("payer", "beneficiary")
        facts = facts.withColumns(
            {f"_{party}_listed": sanctions(col(f"{party}_id")) for party in parties}
        )

    derived_cols = {
        "last_active": coalesce("last_active", "_profile_last_active"),
        "has_profile": expr("has_profile IS TRUE"),
        "sanctioned": expr("(_payer_listed OR _beneficiary_listed) IS TRUE"),
    }
    temp_cols = [name for name in _PAYER_FACT_DEFAULTS if name.startswith("_")]
    return (
        with_default_columns(facts, _PAYER_FACT_DEFAULTS)
        .withColumns(derived_cols)
        .drop(*temp_cols)
    )
