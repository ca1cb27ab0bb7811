"""Training labels from review verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit, max_by

from ledgerwatch.functions.columns import with_default_columns
from ledgerwatch.functions.verdicts import CLASSES, label_from_flag


def get_latest_reviews(review_flags: DataFrame) -> DataFrame:
    """Return each reviewed payment's latest verdict, even if null, as ``review_flag``, with ``reviewed`` true."""
    latest = review_flags.groupBy("tx_id").agg(
        max_by("flag", "flag_id").alias("review_flag")
    )
    return latest.withColumn("reviewed", lit(True))


def with_labels(
    df: DataFrame,
    review_flags: DataFrame | None = None,
    fallback_flag: str | None = None,
) -> DataFrame:
    """Add ``label`` and ``label_source``. Precedence: latest review, then the ``fallback_flag`` column, then Normal."""
    joined = (
        df
        if review_flags is None
        else df.join(get_latest_reviews(review_flags), "tx_id", "left")
    )
    return with_default_columns(
        joined, {"review_flag": "STRING(NULL)", "reviewed": "false"}
    ).select(
        *df.columns,
        label_from_flag(
            expr(f"IF(reviewed, review_flag, {fallback_flag or 'NULL'})")
        ).alias("label"),
        expr("IF(reviewed, 'review', 'audit') AS label_source"),
    )


def count_rows_by_class(df: DataFrame) -> dict[str, int]:
    """Return the row count for each ``label`` present, in class order."""
    counts = df.selectExpr(*[f"count_if(label = '{name}')" for name in CLASSES]).first()
    return {name: count for name, count in zip(CLASSES, counts, strict=True) if count}


def with_label_codes_and_weights(df: DataFrame) -> DataFrame:
    """Add ``label_code``, the label's index among the classes present, and a balanced ``class_weight``."""
    counts = count_rows_by_class(df)
    weights = [
        sum(counts.values()) / (len(counts) * count) for count in counts.values()
    ]
    code = (
        array_position(lit(list(counts)).cast("array<string>"), col("label")) - 1
    ).cast("int")
    return df.withColumns(
        {
            "label_code": code,
            "class_weight": get(lit(weights).cast("array<double>"), code),
        }
    )
