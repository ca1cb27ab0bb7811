"""Row selection by rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, preserving nulls in other columns.

    Rows are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), order_col).alias("_last")
    )
    return latest.select(
        *[name if name in keys else f"_last.{name}" for name in df.columns]
    )
