"""Corpus-wide counts of keys that are too numerous for one row each: one or more per word of every text.

Documents are hash-partitioned into shards of bounded size. All records that a shard sends to one destination
(``address``) are shuffled as a single *packed row* of arrays, which avoids Spark's per-row overhead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, pmod, xxhash64

from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.llm.text import ROW_BYTES, flat, runs
from ledgerwatch.operators.joins import lookup
from ledgerwatch.session import configured
from ledgerwatch.sources.scratch import materialize

SHARD_BYTES = 6 * 2**20

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with zstd compression, and let Spark clean up the upstream shuffle files immediately."""
    with configured(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df)


def pack_by_shard(
    shard_ids: np.ndarray, **fields: np.ndarray | pa.Array | int
) -> pa.Table:
    """Pack records into one row per destination shard, with an array per field. Scalar fields are stored once per row."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts, sizes = runs(shard_ids[order])
    columns = {
        name: (
            np.full(len(starts), values)
            if isinstance(values, int)
            else values_to_list_array(values.take(order), sizes)
        )
        for name, values in fields.items()
    }
    return pa.table({"address": shard_ids[order[starts]].astype(np.int64), **columns})


def unpack_fields(packed: pa.Table | pa.RecordBatch, *fields: str) -> list[np.ndarray]:
    """Flatten numeric fields of packed rows to one entry per record. The first field must be an array column."""
    columns = [flat(packed[name]) for name in fields]
    sizes = columns[0].value_lengths().to_numpy()
    return [
        (
            c.flatten().to_numpy()
            if pa.types.is_list(c.type)
            else np.repeat(c.to_numpy(), sizes)
        )
        for c in columns
    ]


class KeyOccurrences(NamedTuple):
    """The keys found in a shard. Each has a label, such as its document ID, and a weight (``counted``, 1 by default)."""

    keys: np.ndarray
    labels: np.ndarray | int = 0
    counted: np.ndarray | None = None


def _aggregate_by_key(
    keys: np.ndarray, labels: np.ndarray | int, weights: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return each key's group code, followed by the key, total weight and minimum label of each group."""
    codes, distinct_keys = pd.factorize(keys.view(np.int64))
    min_labels = np.full(len(distinct_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_labels, codes, labels)
    return (
        codes,
        distinct_keys,
        np.bincount(codes, weights, len(distinct_keys)).astype(np.int64),
        min_labels,
    )


def look_up_counts(counts: pa.Table, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up each key's ``total`` and ``first`` in a shard's ``ShardedCorpus.count_keys`` output, or 0 if missing."""
    known_keys, totals, min_labels = unpack_fields(counts, "key", "total", "first")
    indices = pd.Index(known_keys).get_indexer(keys.view(np.int64))
    return np.append(totals, 0)[indices], np.append(min_labels, 0)[indices]


def _reassign_shard_keys(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Assign a new shard key (``lot``) to every row whose key is in ``skewed_keys``.

    These rows differ only by position, which can change on a task retry, so they are materialized with their new keys.
    """
    skewed_keys = materialize(skewed_keys)
    position_hash = xxhash64(monotonically_increasing_id())
    salted_df = materialize_compressed(
        lookup(df, skewed_keys, "lot", "left_semi").withColumn("lot", position_hash)
    )
    return lookup(df, skewed_keys, "lot", "left_anti").unionByName(salted_df)


@dataclass(frozen=True)
class ShardedCorpus:
    """Documents with a shard ID (``address``) below ``count``, hashed so that sources and duplicates spread evenly."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, n_shards: int) -> ShardedCorpus:
        """Assign rows to ``n_shards`` shards by their pseudo-random shard key, the ``lot`` column."""
        return cls(df.withColumn("address", pmod("lot", n_shards)), n_shards)

    @classmethod
    def of_size(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardedCorpus:
        """Partition documents into shards of about ``shard_bytes``, or smaller ones if cores would otherwise be idle.

        Rows with the same ``doc_id`` and ``text`` go to the same shard, unless they alone would exceed the shard size.
        """
        keyed_df = docs.withColumn("lot", xxhash64("doc_id", "text"))
        key_stats = keyed_df.groupBy("lot").agg(
            expr(f"sum(nvl(octet_length(text), 0) + {ROW_BYTES}L) AS size"),
            expr("count(*) AS n_rows"),
        )
        is_skewed = f"n_rows > 1 AND size > {shard_bytes}"
        total_bytes, n_skewed = key_stats.selectExpr(
            "nvl(sum(size), 1)", f"count_if({is_skewed})"
        ).first()
        if n_skewed:
            keyed_df = _reassign_shard_keys(
                keyed_df, key_stats.where(is_skewed).select("lot")
            )
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        return cls.deal(
            keyed_df,
            max(
                ceil(total_bytes / shard_bytes),
                min(n_cores, ceil(16 * total_bytes / shard_bytes)),
            ),
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard."""
        return self.rows.groupBy("address").applyInArrow(func, schema)

    def apply_with(
        self,
        packed_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ):
        """Cogroup each shard with its rows in ``packed_df`` and apply ``func`` to the pair."""
        return (
            self.rows.groupBy("address")
            .cogroup(packed_df.groupBy("address"))
            .applyInArrow(func, schema)
        )

    def count_keys(
        self, extract_keys: Callable[[pa.Table], KeyOccurrences], at_least: int
    ) -> DataFrame:
        """Return, for each shard, the corpus-wide ``total`` and ``first`` (minimum) label of each of its keys whose
        total is ``at_least`` or more.

        Keys are pre-aggregated within each shard before the shuffle, so frequent keys do not cause skew.
        """
        n_buckets = self.count

        def count_in_shard(shard: pa.Table) -> pa.Table:
            _, keys, totals, min_labels = _aggregate_by_key(*extract_keys(shard))
            shard_id = shard["address"][0].as_py()
            return pack_by_shard(
                keys % n_buckets,
                key=keys,
                total=totals.astype(np.int32),
                first=min_labels,
                sender=shard_id,
            )

        def merge_counts(bucket: pa.Table) -> pa.Table:
            keys, weights, labels, source_shards = unpack_fields(
                bucket, "key", "total", "first", "sender"
            )
            codes, _, totals, min_labels = _aggregate_by_key(keys, labels, weights)
            is_frequent = totals[codes] >= at_least
            return pack_by_shard(
                source_shards[is_frequent],
                key=keys[is_frequent],
                total=totals[codes[is_frequent]],
                first=min_labels[codes[is_frequent]],
            )

        partial_counts = self.apply(
            count_in_shard,
            "address long, key array<long>, total array<int>, first array<long>, sender long",
        )
        schema = "address long, key array<long>, total array<long>, first array<long>"
        return materialize_compressed(
            partial_counts.groupBy("address").applyInArrow(merge_counts, schema)
        )
