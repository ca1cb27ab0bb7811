"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``unix_micros``, ``timestampdiff`` and ``date_trunc`` convert through the session time zone, which shifts local
times near a daylight-saving transition. These expressions avoid that. They take column names or SQL expressions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A payment received more than this long after its event time is a late arrival.
ALLOWED_DELAY_MICROS = MICROS_PER_HOUR


def timestamp_sql(timestamp: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal; ``lit`` would attach the local time zone."""
    return f"TIMESTAMP_NTZ'{timestamp.isoformat(sep=' ')}'"


def _seconds_between_sql(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return expr(f"CAST({_seconds_between_sql(start, end)} * 1000000 AS BIGINT)")


def epoch_micros(timestamp: str) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    return micros_between("TIMESTAMP_NTZ'1970-01-01'", timestamp)


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``epoch_micros``."""
    return expr(f"TIMESTAMP_NTZ'1970-01-01' + {micros} * INTERVAL 1 MICROSECOND")


def whole_days_between(start: str, end: str) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down, so -12 hours gives -1."""
    return expr(
        f"CAST(FLOOR(DOUBLE(FLOOR({_seconds_between_sql(start, end)})) / 86400) AS INT)"
    )


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return expr(
        f"CAST(DATE({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def is_late_arrival() -> Column:
    """Return whether a payment's ``received_at`` is more than the allowed delay after its ``ts``."""
    return expr(f"received_at > ts + INTERVAL {ALLOWED_DELAY_MICROS} MICROSECONDS")
