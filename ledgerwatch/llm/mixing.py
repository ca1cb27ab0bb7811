"""Mix sources to target weights using only built-in DataFrame functions.

Each source first contributes as many full epochs as fit in its target. The remainder is filled by weighted sampling
without replacement (Efraimidis and Spirakis): each document gets an exponentially distributed key divided by its
quality weight, and documents are selected in key order until their sizes add up to the remainder.

The key at which a source's remainder is reached is its cutoff (the ``cut`` column). Once the cutoff is known, each
document can be kept or dropped within its own partition.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from ledgerwatch.llm.text import WORD_PATTERN
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.scratch import materialize

_LEAST_QUALITY, _MOST_QUALITY = 1e-100, 1e100


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _with_exclusive_cumsum(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str], value_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the preceding rows in each group.

    The ``step`` column buckets the rows and must be non-decreasing in the sort order. One window runs within each
    bucket and another over the bucket totals, so no single task has to process an entire group.
    """

    def sum_preceding(partition_cols: list[str], *sort_cols: Column | str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    bucket_cols = [*group_cols, "step"]
    bucket_offsets = (
        df.groupBy(bucket_cols)
        .agg(F.sum(value_col).alias(value_col))
        .select(*bucket_cols, sum_preceding(group_cols, "step").alias("carried"))
    )
    return df.join(bucket_offsets, bucket_cols).withColumn(
        "before", col("carried") + sum_preceding(bucket_cols, *order_cols)
    )


def assign_cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in order of code points with null last, the weights of ``cycle`` again and again."""
    sort_order = asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(sort_order)
    partitioned = materialize(
        sources.withColumns(
            {"step": spark_partition_id(), "one": lit(1), "all": lit(0)}
        )
    )
    ranked = _with_exclusive_cumsum(partitioned, ["all"], [sort_order], "one")
    return ranked.select(
        "source",
        lit([float(w) for w in weights])[col("before") % len(weights)].alias("weight"),
    )


def _solve_words_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Find the words per unit of weight at which the targets, each limited to its ``cap``, sum to the budget.

    Uses water-filling: each iteration caps more sources and redistributes the remaining budget.
    """
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= col("cap")
        totals = sources.select(
            count_if(is_capped).alias("n_capped"),
            (
                F.sum("source_size") * budget_share
                - F.sum(when(is_capped, col("cap")).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.n_capped <= n_capped or not totals.weight:
            return words_per_weight
        words_per_weight = totals.left / totals.weight
        n_capped = totals.n_capped


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("group")


def _sampling_sort_key(quality: Column | None, seed: int) -> Column:
    """Build a document's sort key for sampling: its exponential ``key`` followed by a tie-breaker."""
    tie_breaker = struct("doc_id", xxhash64("source", "text").alias("version"))
    quality = nanvl(lit(1.0) if quality is None else quality.cast("double"), lit(0.0))
    uniform = (shiftrightunsigned(xxhash64(lit(seed), tie_breaker), 12) + 0.5) / 2.0**52
    key = -log(uniform) / least(
        greatest(quality, lit(_LEAST_QUALITY)), lit(_MOST_QUALITY)
    )
    return struct(key.alias("key"), tie_breaker.alias("identity")).alias("draw")


def _cuts(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the cutoff (``cut``) of each non-empty source. Of the ``n_tied`` rows at the cutoff, ``n_drawn`` are sampled.

    Duplicate rows share a sort key and are aggregated before sorting.
    """
    key_counts = (
        doc_sizes.filter("size > 0")
        .groupBy("group", "draw", "size")
        .agg(count("*").alias("n_tied"))
    )
    # Regardless of the weights, a bucket of this width in log(key) holds fewer than sqrt(n_docs) of a source's documents.
    bucketed = lookup(
        key_counts, sources.select("group", "n_docs", "rest"), "group", "inner"
    ).withColumns(
        {
            "step": floor(log("draw.key") * sqrt("n_docs")),
            "words": col("size") * col("n_tied"),
        }
    )
    return (
        _with_exclusive_cumsum(bucketed, ["group"], ["draw"], "words")
        .filter("before <= rest AND rest < before + words")
        .selectExpr(
            "group",
            "draw AS cut",
            "n_tied",
            "ceil((rest - before) / size - 0.5) AS n_drawn",
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for ``docs``. ``sources`` holds each source's target, number of full ``epochs`` and cutoff."""

    docs: DataFrame
    draw: Column
    sized: DataFrame
    sources: DataFrame

    def report(self) -> DataFrame:
        """Return sampling statistics for each row of ``docs``.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.
        Sizes are word counts, and ``taken`` is ``copies`` times ``size``.
        """
        df = self._with_copies(self.sized).withColumn(
            "copies", expr("IF(size > 0, copies, 0)")
        )
        size_exprs = ("size", "source_size", "target", "copies * size AS taken")
        return df.selectExpr(
            "draw.identity.doc_id", *size_exprs, "copies", "group.source"
        )

    def documents(self) -> DataFrame:
        """Return the rows of ``docs`` with all their columns, each repeated as many times as it was sampled."""
        df = self.docs.filter(col("text").rlike(WORD_PATTERN)).select(
            _source_join_key(), self.draw, struct("*").alias("row")
        )
        return (
            self._with_copies(df)
            .selectExpr("row", "explode(array_repeat(0, int(copies)))")
            .select("row.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        """Add ``copies``. If a cutoff splits a set of duplicate rows, rank them by partition and sample the first ``n_drawn``."""
        splits_ties = expr("0 < n_drawn AND n_drawn < n_tied")
        is_at_cutoff = expr("draw <=> cut")
        unambiguous = (
            lookup(df, self.sources, "group", "inner")
            .filter(~(is_at_cutoff & splits_ties))
            .withColumn("is_drawn", expr("IF(n_drawn > 0, draw <= cut, draw < cut)"))
        )
        tied = lookup(df, self.sources.filter(splits_ties), "group", "inner").filter(
            is_at_cutoff
        )
        tied = materialize(
            tied.withColumns({"step": spark_partition_id(), "one": lit(1)})
        )
        ranked = _with_exclusive_cumsum(tied, ["group"], ["draw"], "one").withColumn(
            "is_drawn", expr("before < n_drawn")
        )
        return unambiguous.union(ranked.select(unambiguous.columns)).withColumn(
            "copies", expr("epochs + int(is_drawn)")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that allocates ``budget_share`` of all words across sources by their ``weight`` in ``weights``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. A source's sampled word count is within half a document of its target. Sampling depends only on
    ``seed`` and the row, so reruns are reproducible; ``quality`` must also be a deterministic function of the row.

    A null source is treated like any other source. Sources without a positive weight and documents without words are
    excluded. Documents whose ``quality`` is null or non-positive are sampled last. Duplicate rows are counted
    separately, and ``doc_id`` may be null. Other columns do not affect the plan, regardless of their names.
    """
    sort_key = _sampling_sort_key(quality, seed)
    doc_sizes = materialize(
        docs.select(_source_join_key(), sort_key, word_count("text").alias("size"))
    )
    sources = materialize(
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
        .join(
            weights.filter("weight > 0")
            .groupBy(_source_join_key())
            .agg(F.max("weight").alias("weight")),
            "group",
            "left",
        )
        .withColumns(
            {
                "weight": expr("double(nvl(weight, 0))"),
                "cap": col("source_size") * float(max_epochs),
            }
        )
    )
    targets = (
        sources.withColumn(
            "target",
            least(
                col("weight") * _solve_words_per_weight(sources, budget_share),
                col("cap"),
            ),
        )
        .withColumn("rest", expr("target % greatest(source_size, 1)"))
        .withColumn(
            "epochs", expr("bigint(round((target - rest) / greatest(source_size, 1)))")
        )
    )
    return MixPlan(
        docs,
        sort_key,
        doc_sizes,
        materialize(targets.join(_cuts(doc_sizes, targets), "group", "left")),
    )
