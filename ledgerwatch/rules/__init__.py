"""The configurable rule engine and the fixed first-line screening."""

from ledgerwatch.rules.builtin import BUILTIN_RULES
from ledgerwatch.rules.config import DEFAULT_CONFIG_PATH, RuleConfig
from ledgerwatch.rules.engine import RuleEngine, candidates
from ledgerwatch.rules.facts import id_ends_with, payment_facts
from ledgerwatch.rules.registry import Check, RuleRegistry

__all__ = [
    "BUILTIN_RULES",
    "DEFAULT_CONFIG_PATH",
    "Check",
    "RuleConfig",
    "RuleEngine",
    "RuleRegistry",
    "candidates",
    "id_ends_with",
    "payment_facts",
]
