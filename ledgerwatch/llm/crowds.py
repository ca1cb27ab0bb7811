"""Split dense clusters of shingle sets into finer buckets (see ``signatures.DenseClusterSignatures``).

Two counting passes run over the sets in dense clusters only. The first finds shingles that occur in a single set, and
the second finds the bucket leader of every hosted signature in the second-level partition.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.llm.shards import (
    KeyOccurrences,
    ShardedCorpus,
    look_up_counts,
    materialize_compressed,
)
from ledgerwatch.llm.signatures import DenseClusterSignatures, ShingleSets
from ledgerwatch.llm.text import flat, is_run_start
from ledgerwatch.sources.scratch import release

_SHINGLE_SET_SCHEMA = "digest binary, doc_id long, n_shingles long, crowd long, circle long, shingles array<long>"
_METADATA_COLUMNS = ["digest", "doc_id", "n_shingles", "crowd", "circle"]


def _to_shingle_sets(shard: pa.Table) -> ShingleSets:
    shingle_lists = flat(shard["shingles"])
    return ShingleSets(
        shingle_lists.flatten().to_numpy().view(np.uint64),
        shingle_lists.value_lengths().to_numpy().astype(np.int64),
    )


def _drop_unique_shingles(shard: pa.Table, counts: pa.Table) -> pa.Table:
    sets = _to_shingle_sets(shard)
    is_shared = look_up_counts(counts, sets.shingles)[0] > 0
    sizes = np.bincount(
        np.repeat(np.arange(len(shard)), sets.sizes)[is_shared], minlength=len(shard)
    )
    shared_shingles = values_to_list_array(
        sets.shingles[is_shared].view(np.int64), sizes
    )
    return shard.select(_METADATA_COLUMNS).append_column("shingles", shared_shingles)


def _compute_cluster_signatures(
    shard: pa.Table, threshold: Fraction
) -> DenseClusterSignatures:
    return DenseClusterSignatures.of(
        _to_shingle_sets(shard),
        shard["n_shingles"].to_numpy(),
        shard["crowd"].to_numpy(),
        threshold,
    )


def _get_host_occurrences(shard: pa.Table, threshold: Fraction) -> KeyOccurrences:
    signatures = _compute_cluster_signatures(shard, threshold)
    host_ids = np.where(
        signatures.is_hosted,
        shard["doc_id"].to_numpy()[signatures.rows],
        np.iinfo(np.int64).max,
    )
    return KeyOccurrences(signatures.values, host_ids, signatures.is_hosted)


def _with_bucket_leaders(
    shard: pa.Table, counts: pa.Table, threshold: Fraction
) -> pa.Table:
    signatures = _compute_cluster_signatures(shard, threshold)
    n_hosts, leaders = look_up_counts(counts, signatures.values)
    order = np.lexsort((~signatures.is_hosted, leaders, signatures.rows))
    order = order[n_hosts[order] > 0]
    order = order[is_run_start(signatures.rows[order], leaders[order])]
    result = shard.select([*_METADATA_COLUMNS, "shingles"])
    for name, indices in (
        ("hosts", order[signatures.is_hosted[order]]),
        ("visits", order[~signatures.is_hosted[order]]),
    ):
        n_leaders = np.bincount(signatures.rows[indices], minlength=len(shard))
        result = result.append_column(
            name, values_to_list_array(leaders[indices], n_leaders)
        )
    return result


def split_dense_clusters(
    sets_df: DataFrame, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return ``sets_df`` as a scratch table, with the leaders of the buckets that each set belongs to or probes.

    ``hosts`` lists the buckets that a set belongs to, and ``visits`` those that it only probes. Shingles that occur in
    a single set are dropped from ``shingles``, which does not change any intersection.
    """
    n_shards = ceil(
        sets_df.selectExpr("nvl(sum(8 * n_shingles + 64), 1)").first()[0] / shard_bytes
    )

    def shard_by_digest(df: DataFrame) -> ShardedCorpus:
        return ShardedCorpus.deal(df.withColumn("lot", xxhash64("digest")), n_shards)

    shingle_counts = shard_by_digest(sets_df).count_keys(
        lambda shard: KeyOccurrences(_to_shingle_sets(shard).shingles), at_least=2
    )
    pruned_df = materialize_compressed(
        shard_by_digest(sets_df).apply_with(
            shingle_counts, _drop_unique_shingles, _SHINGLE_SET_SCHEMA
        )
    )
    release(shingle_counts)
    host_counts = shard_by_digest(pruned_df).count_keys(
        lambda shard: _get_host_occurrences(shard, threshold), at_least=1
    )
    schema = f"{_SHINGLE_SET_SCHEMA}, hosts array<long>, visits array<long>"
    bucketed_df = materialize_compressed(
        shard_by_digest(pruned_df).apply_with(
            host_counts,
            lambda shard, counts: _with_bucket_leaders(shard, counts, threshold),
            schema,
        )
    )
    release(pruned_df, host_counts)
    return bucketed_df
