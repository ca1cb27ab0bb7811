"""Summaries of payments, audit records and verdicts, shared by the batch jobs and analyst views."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, expr, lit, row_number, struct
from pyspark.sql.types import NumericType

from ledgerwatch.operators.running import with_position
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.sources.scratch import materialize

HISTOGRAM_BINS = 30
INDICATOR_PREFIX = "rule_"


def compute_hourly_volume(payments: DataFrame) -> DataFrame:
    """Count payments per ``tx_date``, as a 24-element ``hour_counts`` array and a daily total."""
    counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    return (
        payments.selectExpr("DATE(ts) AS tx_date", "hour(ts) AS hour")
        .groupBy("tx_date")
        .agg(
            expr(f"array({counts_sql}) AS hour_counts"), expr("count(*) AS n_payments")
        )
    )


def count_reasons(audit: DataFrame) -> DataFrame:
    """Count occurrences of each value in ``reasons`` and rank them by descending frequency."""
    reasons = audit.select(explode("reasons").alias("reason")).dropna()
    counts = materialize(
        reasons.groupBy("reason").agg(
            expr("count(*) AS n_hits"), expr("-count(*) AS rarity")
        )
    )
    ranked = with_position(
        counts, SliceBoundaries.sample(counts, [], ["rarity", "reason"])
    )
    return ranked.selectExpr("reason", "n_hits", "INT(position) AS hit_rank").orderBy(
        "hit_rank"
    )


def compute_verdict_shares(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count and share of each verdict per layer. Each layer is a single-column DataFrame of verdicts."""
    layer_dfs = [
        df.toDF("verdict").withColumn("layer", lit(layer))
        for layer, df in layers.items()
    ]
    verdicts = reduce(DataFrame.union, layer_dfs).fillna("none")
    counts = verdicts.groupBy("layer", "verdict").agg(expr("count(*) AS n_payments"))
    totals = counts.withColumn(
        "n_layer", F.sum("n_payments").over(Window.partitionBy("layer"))
    )
    return totals.withColumn("share", expr("n_payments / n_layer"))


def compute_histogram(
    cases: DataFrame, score_col: str, flag_col: str, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count cases per flag in equal-width score bins over [0, 1], clamping out-of-range scores to the edge bins."""
    bin_no = expr(
        f"INT(greatest(least(FLOOR(round({n_bins} * {score_col}, 9)), {n_bins - 1}), 0)) AS bin_no"
    )
    counts = (
        cases.dropna(subset=[score_col])
        .groupBy(flag_col, bin_no)
        .agg(expr("count(*) AS n_payments"))
    )
    return counts.selectExpr(
        flag_col,
        "bin_no",
        f"bin_no / {n_bins} AS bin_low",
        f"(bin_no + 1) / {n_bins} AS bin_high",
        "n_payments",
    )


def compute_indicator_totals(log: DataFrame) -> DataFrame:
    """Sum and rank a log's rule indicators, i.e. the numeric ``rule_`` columns whose maximum is 0 or 1."""
    numeric_cols = [
        field.name for field in log.schema if isinstance(field.dataType, NumericType)
    ]
    column_stats = [
        struct(
            lit(name),
            F.sum(f"`{name}`").cast("bigint"),
            F.max(f"`{name}`").cast("double"),
        )
        for name in numeric_cols
        if name.startswith(INDICATOR_PREFIX)
    ]
    stats_array = array(*column_stats).cast(
        "array<struct<rule_column string, n_hits bigint, largest double>>"
    )
    return (
        log.agg(stats_array.alias("columns"), expr("count(*) AS n_rows"))
        .selectExpr("inline(columns)", "n_rows")
        .filter("largest IN (0, 1) OR n_rows = 0")
        .selectExpr(
            "rule_column",
            "nvl(n_hits, 0) AS n_hits",
            "try_divide(n_hits, n_rows) AS hit_rate",
        )
        .withColumn(
            "hit_rank", row_number().over(Window.orderBy(desc("n_hits"), "rule_column"))
        )
    )


def format_text_table(title: str, rows: Sequence[Row]) -> str:
    """Format a small number of collected rows as an aligned plain-text table."""
    if not rows:
        return f"{title}\n(none)\n"
    cells = [list(rows[0].asDict())]
    cells += [
        [f"{value:.4f}" if isinstance(value, float) else str(value) for value in row]
        for row in rows
    ]
    widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
    lines = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in cells]
    return "\n".join([title, *lines, ""])
