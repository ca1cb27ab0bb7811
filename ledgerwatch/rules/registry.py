"""Rule types and a registry for looking up rule definitions by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from ledgerwatch.errors import InvalidInputError
from ledgerwatch.operators.history import HistoryCount


@dataclass(frozen=True)
class Check:
    """A rule's condition, defined as column expressions over a payment and its facts.

    A null ``fires`` is treated as false. ``reason`` is a string or string column shown to the auditor. ``evidence``
    holds the supporting values, which may be of any type, including nested types. ``history`` lists the history counts
    that these expressions depend on.
    """

    fires: Column
    reason: str | Column
    evidence: Mapping[str, Column] = field(default_factory=dict)
    history: tuple[HistoryCount, ...] = ()


@dataclass(frozen=True)
class Rule:
    """A check with its configured name and weight."""

    name: str
    weight: int
    check: Check


class RuleRegistry:
    """Maps rule names to definitions: functions that take keyword settings, all with defaults, and return a check."""

    def __init__(self, inherit: RuleRegistry | None = None):
        self._definitions: dict[str, tuple[int, Callable[..., Check]]] = (
            dict(inherit._definitions) if inherit else {}
        )

    def __contains__(self, name: str) -> bool:
        return name in self._definitions

    @property
    def names(self) -> list[str]:
        """The registered names, in order of registration."""
        return list(self._definitions)

    def register(
        self, name: str, weight: int
    ) -> Callable[[Callable[..., Check]], Callable[..., Check]]:
        """Return a decorator that registers a rule definition with its default weight."""

        def decorator(definition: Callable[..., Check]) -> Callable[..., Check]:
            self._definitions[name] = (weight, definition)
            return definition

        return decorator

    def configure(self, name: str, settings: Mapping[str, object]) -> Rule:
        """Build a rule with the given settings. Unknown settings are ignored, and nulls fall back to the defaults."""
        weight, definition = self._definitions[name]
        params = {
            key: parameter.default
            for key, parameter in inspect.signature(definition).parameters.items()
        }
        params["weight"] = weight
        for key in params.keys() & {
            key for key, value in settings.items() if value is not None
        }:
            if isinstance(params[key], int | float) and not isinstance(
                settings[key], int | float
            ):
                raise InvalidInputError(
                    f"rule {name}: {key} must be a number, not {settings[key]!r}"
                )
            params[key] = settings[key]
        weight = params.pop("weight")
        if weight % 1:
            raise InvalidInputError(
                f"rule {name}: weight must be a whole number, not {weight}"
            )
        return Rule(name, int(weight), definition(**params))
