"""Build, index and query an audit trail in which each rule has its own evidence schema."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, struct

from ledgerwatch import schemas
from ledgerwatch.errors import InvalidInputError
from ledgerwatch.operators.joins import lookup
from ledgerwatch.plans.lookback import index_audit_trail
from ledgerwatch.plans.rule_runs import publish_audit
from ledgerwatch.rules import (
    BUILTIN_RULES,
    DEFAULT_CONFIG_PATH,
    Check,
    RuleConfig,
    RuleEngine,
    RuleRegistry,
    payment_facts,
)
from ledgerwatch.rules.evidence import (
    Scalar,
    build_evidence_catalog,
    flatten_evidence,
    has_evidence,
    find_shared_evidence,
)
from ledgerwatch.rules.evidence_index import EvidenceIndex
from ledgerwatch.rules.facts import PAYMENT_FIELDS
from ledgerwatch.rules.screening import is_ip_ok
from ledgerwatch.sources import outputs
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import release
from ledgerwatch.sources.tables import Tables


def _ip_reputation_check() -> Check:
    evidence = {
        "channel": struct("device_id", "ip"),
        "payer": struct("customer_name", "kyc_verified"),
    }
    return Check(~is_ip_ok(), "address with a bad reputation", evidence)


def _watchlist_check() -> Check:
    entries = "array_sort(concat(nvl(payer_entries, array()), nvl(beneficiary_entries, array())))"
    deduplicated_entries = (
        f"IF(payer_id = beneficiary_id, array_sort(payer_entries), {entries})"
    )
    matches = expr(
        f"transform({deduplicated_entries}, entry -> struct(entry.entity_id, entry.list_type))"
    )
    return Check(col("sanctioned"), "a party is on the watchlist", {"matches": matches})


def _with_names_and_watchlist_entries(facts: DataFrame, tables: Tables) -> DataFrame:
    entries = collect_list(struct("entry_id", "entity_id", "list_type"))
    entries_by_entity = (
        tables.read("watchlist", where="entity_id IS NOT NULL")
        .groupBy("entity_id")
        .agg(entries)
    )
    facts = lookup(facts, tables.payers("customer_name"), "payer_id")
    for role in ("payer", "beneficiary"):
        facts = lookup(
            facts, entries_by_entity.toDF(f"{role}_id", f"{role}_entries"), f"{role}_id"
        )
    return facts


def _read_audit_trail(out: Outputs) -> DataFrame:
    return out.read(outputs.RULE_AUDIT, schemas.RULE_AUDIT)


def _build_audit_trail(tables: Tables, out: Outputs, config_path: str) -> DataFrame:
    registry = RuleRegistry(inherit=BUILTIN_RULES)
    base_config = RuleConfig.from_yaml(config_path)
    registry.register("bad_address", weight=90)(_ip_reputation_check)
    registry.register("listed_party", weight=10)(_watchlist_check)
    engine = RuleEngine(base_config.with_rules("bad_address", "listed_party"), registry)

    payments = tables.read("payments", *PAYMENT_FIELDS, "device_id", "ip")
    facts = payment_facts(
        payments,
        engine.history,
        tables.read("payer_profiles"),
        tables.read("watchlist"),
    )
    release(
        publish_audit(
            engine.audit_records(_with_names_and_watchlist_entries(facts, tables)), out
        )
    )
    return _read_audit_trail(out)


def _parse_json_scalar(json_value: str) -> Scalar:
    try:
        value = json.loads(json_value)
    except json.JSONDecodeError as error:
        raise InvalidInputError(
            f"{json_value} is not a JSON value; put a text in double quotes"
        ) from error
    if isinstance(value, list | dict):
        raise InvalidInputError(
            "only a single value can be looked for; extend the path to reach one"
        )
    return value


def rule_evidence_trail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_path: str = DEFAULT_CONFIG_PATH,
) -> DataFrame:
    """Write each triggered rule's nested, typed evidence to the audit trail, and return it flattened by path.

    Use this job as a template for rules with custom evidence. It adds two rules to the configured ones: one records
    the channel and payer when the IP address has a bad reputation, and one records watchlist matches for either party.
    """
    return flatten_evidence(
        _build_audit_trail(
            Tables(spark, data_dir), Outputs(spark, out_dir), config_path
        )
    )


def _read_or_build_audit_trail(
    spark: SparkSession, data_dir: str, run_dir: str | None
) -> DataFrame:
    out = Outputs(spark, run_dir)
    return (
        _read_audit_trail(out)
        if run_dir
        else _build_audit_trail(Tables(spark, data_dir), out, DEFAULT_CONFIG_PATH)
    )


def evidence_path_catalog(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """List the paths and types in each rule's evidence, so auditors know what they can query.

    Reads the audit trail from ``run_dir`` if given; otherwise writes the ``rule_evidence_trail`` audit trail first.
    """
    return build_evidence_catalog(_read_or_build_audit_trail(spark, data_dir, run_dir))


def shared_evidence_leads(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, min_payers: int = 2
) -> DataFrame:
    """Find evidence strings shared by multiple payers, such as devices, IP addresses and watchlisted parties.

    Reads the audit trail from ``run_dir`` if given; otherwise writes the ``rule_evidence_trail`` audit trail first.
    """
    return find_shared_evidence(
        _read_or_build_audit_trail(spark, data_dir, run_dir), min_payers
    )


def records_with_evidence(
    spark: SparkSession, run_dir: str, rule_name: str, path: str, json_value: str
) -> DataFrame:
    """Filter a stored audit trail to records where a rule's evidence has the given value at ``path``.

    The value is JSON-encoded, so ``"7"``, ``7``, ``true`` and ``null`` are all distinct. In the path, ``*`` is a
    wildcard for any array index: ``matches.*.list_type``.
    """
    search_value = _parse_json_scalar(json_value)
    return _read_audit_trail(Outputs(spark, run_dir)).filter(
        has_evidence(rule_name, path, search_value)
    )


def index_evidence(spark: SparkSession, run_dir: str) -> DataFrame:
    """Index a stored audit trail's records and evidence if not already indexed, and return the first page."""
    first_page = index_audit_trail(spark, run_dir)
    EvidenceIndex.build(Outputs(spark, run_dir))
    return first_page


def stored_evidence(
    spark: SparkSession, run_dir: str, rule_name: str, path: str, json_value: str
) -> DataFrame:
    """Run the ``records_with_evidence`` query on the last indexed snapshot, avoiding a full scan for rare values."""
    search_value = _parse_json_scalar(json_value)
    return EvidenceIndex.open(Outputs(spark, run_dir)).search(
        rule_name, path, search_value
    )
