"""Joins between a large table and a lookup table on a potentially skewed key."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Iterable[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` so that adaptive query execution (AQE) can always handle skew.

    Spark broadcasts ``table`` if it is small enough. Otherwise AQE splits skewed partitions, unless the join shares its
    partitioning with an upstream or downstream operator, such as an aggregation on the same key. Adding the key's hash
    to the join keys matches the same rows but gives the join a distinct partitioning. Join key types must match.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (df.withColumn(_KEY_HASH, F.hash(*join_keys)) for df in (rows, table))
    return left.join(right, [*join_keys, _KEY_HASH], how).drop(_KEY_HASH)
