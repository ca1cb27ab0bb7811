"""Pairwise comparison within candidate groups of any size, split into tasks of bounded size.

Each hash bucket is keyed by its ``leader``, the smallest id in it, and buckets with the same leader form a *group*.
Near-duplicates share many buckets but few leaders, so each is shuffled only a few times, not once per bucket or pair.
A large group is partitioned into *blocks*, and a task compares one *tile*: a single block or a pair of blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerwatch.llm.text import runs
from ledgerwatch.operators.joins import lookup
from ledgerwatch.session import get_task_count
from ledgerwatch.sources.scratch import materialize

_TILE_KEY_COLUMNS = ("leader", "low", "high")


def with_block_count(members: DataFrame, block_weight: int) -> DataFrame:
    """Add ``n_blocks``, the number of blocks needed for the total ``weight`` of each ``leader`` group."""
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum("weight") / block_weight).alias("n_blocks")
    )
    return lookup(
        members, materialize(block_counts.filter("n_blocks > 1")), "leader"
    ).fillna({"n_blocks": 1})


def assign_random_block(
    id_col: str, n_blocks_col: str = "n_blocks", draw: int = 0
) -> Column:
    """Return a member's hash-based block index, assigned independently in each group."""
    return pmod(xxhash64(lit(draw), "leader", id_col), col(n_blocks_col))


def replicate_to_tiles(members: DataFrame, n_partner_blocks: Column) -> DataFrame:
    """Replicate each member to the tiles that pair its ``block`` with each of the first ``n_partner_blocks`` blocks."""
    paired = members.withColumn(
        "partner", explode(sequence(lit(0), n_partner_blocks - 1))
    )
    return paired.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def replicate_to_unresolved_tiles(
    members: DataFrame, id_col: str, block_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate members to the tiles that may contain an unresolved pair.

    A pair needs no comparison if both members are in the same cluster (non-null ``circle``) or both have ``is_guest``
    set. It is therefore enough to compare all members against either those outside the largest cluster by weight, or
    those without ``is_guest``. Whichever set weighs less is flagged ``is_active``. Single-cluster groups are dropped.

    Returns the replicated rows and a scratch table, which the caller must release after using those rows.
    """
    plans = materialize(
        members.groupBy("leader", "circle")
        .agg(
            expr("sum(weight) AS weight"), expr("sum(IF(is_guest, 0, weight)) AS hosts")
        )
        .groupBy("leader")
        .agg(
            expr("sum(weight) AS total"),
            expr("sum(hosts) AS hosts"),
            expr("max(IF(circle IS NULL, NULL, struct(weight, circle))) AS main"),
        )
        .withColumn("active", expr("least(hosts, total - main.weight)"))
        .filter(f"total > {block_weight} OR active = 0")
        .selectExpr(
            "leader",
            "IF(active < hosts, main.circle, NULL) AS main",
            f"ceil(active / {block_weight}) AS n_active",
            f"ceil((total - active) / {block_weight}) AS n_passive",
        )
    )
    planned = (
        lookup(members, plans, "leader")
        .fillna({"n_active": 1, "n_passive": 0})
        .filter("n_active > 0")
    )
    planned = planned.withColumn(
        "is_active", expr("IF(main IS NULL, NOT is_guest, NOT circle <=> main)")
    )
    in_active_block = expr("is_active OR n_passive = 0")
    n_active = col("n_active")
    active_block = assign_random_block(id_col, "n_active")
    passive_block = n_active + assign_random_block(id_col, "n_passive")
    blocked = planned.withColumn(
        "block", when(in_active_block, active_block).otherwise(passive_block)
    )
    return (
        replicate_to_tiles(
            blocked,
            when(in_active_block, n_active + col("n_passive")).otherwise(n_active),
        ),
        plans,
    )


def apply_to_tiles(
    members: DataFrame,
    columns: list[str],
    compare: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on each tile with at least two members. Most tiles are tiny, so many share one Arrow batch."""

    def split_into_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            bounds = runs(*(rows[name].to_numpy() for name in _TILE_KEY_COLUMNS))
            tiles = [
                rows.slice(start, size) for start, size in zip(*bounds, strict=True)
            ]
            pending = tiles[-1:]
            yield tiles[:-1]
        yield pending

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in split_into_tiles(batches):
            if results := [compare(tile) for tile in tiles if len(tile) > 1]:
                yield pa.record_batch(
                    {
                        name: np.concatenate([result[name] for result in results])
                        for name in results[0]
                    }
                )

    partitioned = members.select(*_TILE_KEY_COLUMNS, *columns).repartition(
        get_task_count(members.sparkSession), *_TILE_KEY_COLUMNS
    )
    return partitioned.sortWithinPartitions(*_TILE_KEY_COLUMNS).mapInArrow(
        compare_tiles, schema
    )
