"""Rule configurations, loaded from a YAML file or a versioned configuration table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from pathlib import Path

import yaml
from pyspark.sql import DataFrame

from ledgerwatch.errors import InvalidInputError, MissingInputError

DEFAULT_CONFIG_PATH = str(Path(__file__).with_name("default_rules.yml"))

_THRESHOLD_KEYS = ("str_threshold", "high_risk_threshold", "medium_threshold")


@dataclass(frozen=True)
class RuleConfig:
    """The ordered rules to run, their settings, and the minimum score for each flag."""

    rules: Mapping[str, Mapping[str, object]]
    version: str = "rules-unknown"
    str_threshold: int = 120
    high_risk_threshold: int = 80
    medium_threshold: int = 40

    def with_rules(self, *names: str) -> RuleConfig:
        """Return a copy with the named rules appended using default settings. Existing rules are unchanged."""
        return replace(
            self,
            rules={
                **self.rules,
                **{name: {} for name in names if name not in self.rules},
            },
        )

    @classmethod
    def from_mapping(cls, document: object) -> RuleConfig:
        """Build a configuration from parsed YAML or JSON. Missing or null values fall back to their defaults."""
        rules = (document.get("rules") or {}) if isinstance(document, Mapping) else None
        if not isinstance(rules, Mapping) or not all(
            isinstance(params or {}, Mapping) for params in rules.values()
        ):
            raise InvalidInputError(
                "a rule configuration must map 'rules' to each rule's name and settings"
            )
        options = {
            name: document[name]
            for name in _THRESHOLD_KEYS
            if document.get(name) is not None
        }
        if not all(
            isinstance(threshold, int | float) for threshold in options.values()
        ):
            raise InvalidInputError(f"flag thresholds must be numbers, not {options}")
        if document.get("version") is not None:
            options["version"] = str(document["version"])
        return cls({name: params or {} for name, params in rules.items()}, **options)

    @classmethod
    def from_yaml(cls, path: str = DEFAULT_CONFIG_PATH) -> RuleConfig:
        """Load a configuration from a YAML file, with or without a byte-order mark."""
        if not Path(path).is_file():
            raise MissingInputError(f"rule configuration not found: {path}")
        try:
            return cls.from_mapping(
                yaml.safe_load(Path(path).read_text(encoding="utf-8-sig"))
            )
        except yaml.YAMLError as error:
            raise InvalidInputError(
                f"rule configuration {path} is not valid YAML: {error}"
            ) from error

    @classmethod
    def all_from_table(cls, rule_configs: DataFrame) -> Iterator[RuleConfig]:
        """Yield every version in a ``rule_configs`` table, fetching one partition at a time to the driver."""
        for row in rule_configs.toLocalIterator():
            rules = {
                rule.rule_name: dict(filter(None, rule.params or ()))
                for rule in row.rule_list
                if rule
            }
            yield cls.from_mapping(
                {**row.asDict(), "version": row.config_version, "rules": rules}
            )
