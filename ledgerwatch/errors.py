"""Exceptions for failures that an operator can fix, raised with actionable messages."""


class MonitoringError(Exception):
    """Base class for all errors that this package raises explicitly."""


class MissingInputError(MonitoringError):
    """A required file, table, model or upstream output does not exist."""


class InvalidInputError(MonitoringError):
    """An input exists but has the wrong columns, the wrong types or an invalid configuration."""
