"""Exact Jaccard similarity self-join of documents over their word shingles.

PartEnum signatures (see ``signatures``) are counted across the corpus. Documents that share a signature go to the same
bucket (see ``tiles``), where candidate pairs are verified by set intersection. Identical shingle sets are deduplicated
before the join. Shingles are compared as 64-bit hashes.

Members of a dense bucket are first compared in small random blocks, which connects a cluster of near-duplicates.
If several components remain, the sets are repartitioned (see ``crowds``) to find every missing edge.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    first,
    greatest,
    lit,
    posexplode,
    size,
)

from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.llm.crowds import split_dense_clusters
from ledgerwatch.llm.shards import (
    SHARD_BYTES,
    KeyOccurrences,
    ShardedCorpus,
    look_up_counts,
    materialize_compressed,
)
from ledgerwatch.llm.signatures import ShingleSets, Signatures
from ledgerwatch.llm.text import sizes_to_offsets, is_run_start
from ledgerwatch.llm.tiles import (
    apply_to_tiles,
    replicate_to_unresolved_tiles,
    replicate_to_tiles,
    assign_random_block,
    with_block_count,
)
from ledgerwatch.operators.graph import connected_components
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.scratch import materialize, release

BLOCK_SHINGLES = 1_000_000

# Fixed overhead added to each set's shingle count when sizing blocks. Bounds the number of small sets in a tile.
_SET_WEIGHT = 400

# A bucket with more sets than this is treated as dense.
_DENSE_CLUSTER_MIN_SETS = 48


def _compute_signature_occurrences(
    shard: pa.Table, width: int, threshold: Fraction
) -> KeyOccurrences:
    bands = Signatures.in_both_bands(ShingleSets.of(shard["text"], width), threshold)
    rows = np.concatenate([band.row_of_each for band in bands])
    return KeyOccurrences(
        np.concatenate([band.values for band in bands]),
        shard["doc_id"].to_numpy()[rows],
    )


def _build_candidates(
    shard: pa.Table, counts: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Return each document's set size and, for join candidates, its shingle set and bucket keys (``leaders``)."""
    sets = ShingleSets.of(shard["text"], width)
    assignments = []
    for band in Signatures.in_both_bands(sets, threshold):
        doc_counts, first_doc_ids = look_up_counts(counts, band.values)
        selected = band.worth_joining(doc_counts)
        assignments.append((band.row_of_each[selected], first_doc_ids[selected]))
    rows, bucket_keys = map(np.concatenate, zip(*assignments, strict=True))
    order = np.lexsort((bucket_keys, rows))
    order = order[is_run_start(rows[order], bucket_keys[order])]
    n_buckets = np.bincount(rows[order], minlength=len(shard))

    sizes = sets.sizes * (n_buckets > 0)
    shingles = sets.shingles[np.repeat(n_buckets > 0, sets.sizes)]
    digests = [
        xxhash.xxh3_128_digest(shingles[a:b]) if b > a else None
        for a, b in pairwise(sizes_to_offsets(sizes))
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_shingles": sets.sizes,
            "digest": pa.array(digests, pa.binary()),
            "leaders": values_to_list_array(bucket_keys[order], n_buckets),
            "shingles": values_to_list_array(shingles.view(np.int64), sizes),
        }
    )


def _verify_tile(
    tile: pa.RecordBatch, threshold: Fraction, spanning: bool
) -> dict[str, np.ndarray]:
    """Return the verified edges of a tile's active sets. With ``spanning``, skip sets that are already connected."""
    is_active = tile["is_active"].to_numpy(zero_copy_only=False)
    if not is_active.all():
        tile = tile.take(np.argsort(~is_active, kind="stable"))
    sizes = tile["n_shingles"].to_numpy()
    lengths = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    encoded = tile["shingles"].flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    offsets = sizes_to_offsets(lengths)
    in_current = np.zeros(len(encoded.dictionary), np.int32)
    n_active = is_active.sum()

    pending = np.arange(len(tile))
    pending_codes = codes
    frontier = []
    edges = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    while len(pending) > (not frontier) and (frontier or pending[0] < n_active):
        if frontier:
            current = frontier.pop()
        else:
            current, pending, pending_codes = (
                pending[0],
                pending[1:],
                pending_codes[lengths[pending[0]] :],
            )
        current_codes = codes[offsets[current] : offsets[current + 1]]
        in_current[current_codes] = 1
        intersection = np.add.reduceat(
            in_current[pending_codes],
            sizes_to_offsets(lengths[pending])[:-1],
            dtype=np.int64,
        )
        in_current[current_codes] = 0
        union = sizes[pending] + sizes[current] - intersection
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        if is_match.any():
            edges.append(
                (
                    np.full(is_match.sum(), current),
                    pending[is_match],
                    intersection[is_match] / union[is_match],
                )
            )
            if spanning:
                frontier.extend(pending[is_match])
                pending, pending_codes = (
                    pending[~is_match],
                    pending_codes[np.repeat(~is_match, lengths[pending])],
                )
    src, dst, similarity = map(np.concatenate, zip(*edges, strict=True))
    endpoints = tile["doc_id"].to_numpy()[[src, dst]]
    return {
        "a": endpoints.min(axis=0),
        "b": endpoints.max(axis=0),
        "similarity": similarity,
    }


@dataclass(frozen=True)
class _SimilarityJoin:
    """Prepared join state. ``docs`` has one row per document, and ``sets`` one per distinct candidate shingle set."""

    threshold: Fraction
    block_shingles: int
    shard_bytes: int
    docs: DataFrame
    sets: DataFrame

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        width: int,
        threshold: float,
        block_shingles: int,
        shard_bytes: int,
    ) -> _SimilarityJoin:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(col("doc_id").cast("long"), "text")
        shards = ShardedCorpus.of_size(texts, shard_bytes)
        keyed_shards = ShardedCorpus(
            shards.rows.filter("doc_id IS NOT NULL"), shards.count
        )
        counts = keyed_shards.count_keys(
            lambda shard: _compute_signature_occurrences(shard, width, exact_threshold),
            at_least=2,
        )
        candidates = materialize_compressed(
            shards.apply_with(
                counts,
                lambda shard, shard_counts: _build_candidates(
                    shard, shard_counts, width, exact_threshold
                ),
                "doc_id long, n_shingles long, digest binary, leaders array<long>, shingles array<long>",
            ).withColumn("digest", expr("IF(doc_id IS NULL, NULL, digest)"))
        )
        release(counts)
        sets = materialize_compressed(
            candidates.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *[first(c).alias(c) for c in ("n_shingles", "leaders", "shingles")],
            )
        )
        return cls(exact_threshold, block_shingles, shard_bytes, candidates, sets)

    def members(self, least_weight: int = 0) -> DataFrame:
        """Return one row per (set, bucket) pair, with the bucket's block count."""
        weight = greatest(col("n_shingles") + _SET_WEIGHT, lit(least_weight))
        members = self.sets.withColumns(
            {"leader": explode("leaders"), "weight": weight, "is_active": lit(True)}
        )
        return with_block_count(members, self.block_shingles)

    def membership(self) -> DataFrame:
        """Return each document's set size and ``class_id``, the smallest ``doc_id`` with the same non-empty set."""
        classes = self.sets.selectExpr("digest", "doc_id AS class_id")
        doc_sizes = self.docs.select("doc_id", "n_shingles", "digest")
        singletons = doc_sizes.filter("digest IS NULL").withColumn(
            "class_id", col("doc_id")
        )
        return singletons.unionByName(
            lookup(doc_sizes, classes, "digest", "inner")
        ).drop("digest")

    def links(self, tiled: DataFrame, spanning: bool) -> DataFrame:
        """Return the verified edges ``(a, b)`` between the members of each tile."""
        threshold = self.threshold
        schema = "a long, b long, similarity double"
        columns = ["doc_id", "is_active", "n_shingles", "shingles"]
        return apply_to_tiles(
            tiled, columns, lambda tile: _verify_tile(tile, threshold, spanning), schema
        )

    def links_within_blocks(self, members: DataFrame) -> DataFrame:
        """Return spanning edges per block. Each member goes to two blocks to keep large clusters connected."""
        blocks = array_distinct(
            array(*[assign_random_block("digest", draw=seed) for seed in range(2)])
        )
        return self.links(
            members.withColumn("low", explode(blocks)).withColumn("high", col("low")),
            True,
        )

    def completed(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Merge the ``components`` that are connected by cross-block edges in dense buckets."""
        component_ids = components.selectExpr("node AS doc_id", "leader AS circle")
        dense_members = lookup(
            members.filter("n_blocks > 1").select("digest", "doc_id", "leader"),
            component_ids,
            "doc_id",
        )
        dense_members = dense_members.withColumn("circle", coalesce("circle", "doc_id"))
        mixed_buckets = (
            dense_members.groupBy("leader")
            .agg(expr("min(circle) < max(circle) AS is_mixed"))
            .filter("is_mixed")
        )
        unresolved = materialize(
            lookup(dense_members, mixed_buckets, "leader", "left_semi")
        )
        if unresolved.isEmpty():
            release(unresolved)
            return components

        clusters = connected_components(
            unresolved.selectExpr("circle AS a", "leader AS b").distinct()
        )
        cluster_sets = unresolved.select("digest", "circle").distinct()
        cluster_sets = lookup(
            cluster_sets,
            clusters.selectExpr("node AS circle", "leader AS crowd"),
            "circle",
        )
        cluster_sets = cluster_sets.withColumn("crowd", coalesce("crowd", "circle"))
        cluster_sets = materialize_compressed(
            cluster_sets.join(self.sets.drop("leaders"), "digest")
        )
        sets = split_dense_clusters(cluster_sets, self.threshold, self.shard_bytes)
        rebucketed = sets.select(
            "*", posexplode(concat("hosts", "visits")).alias("place", "leader")
        ).withColumns(
            {
                "is_guest": col("place") >= size("hosts"),
                "weight": col("n_shingles") + _SET_WEIGHT,
            }
        )
        tiled, plans = replicate_to_unresolved_tiles(
            rebucketed.filter("size(shingles) > 0"), "digest", self.block_shingles
        )
        merged = connected_components(
            self.links(tiled, spanning=True).select("a", "b").union(components)
        )
        release(unresolved, cluster_sets, sets, plans)
        return merged


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` per input row.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``class_id`` the smallest with an
    identical set. Only enough edges to connect each cluster are verified, so runtime is linear in cluster size.

    A null or blank text matches nothing. Neither does a row with a null ``doc_id``, whose output ids are null. Rows
    that share a ``doc_id`` belong to one component. Other columns are ignored. ``block_shingles`` and ``shard_bytes``
    affect only performance.
    """
    join = _SimilarityJoin.prepare(docs, width, threshold, block_shingles, shard_bytes)
    membership = materialize(join.membership())
    members = join.members(least_weight=block_shingles // _DENSE_CLUSTER_MIN_SETS)
    edges = (
        join.links_within_blocks(members)
        .select("a", "b")
        .union(membership.select("doc_id", "class_id"))
    )
    components = join.completed(members, connected_components(edges))
    release(join.docs, join.sets)
    doc_components = lookup(
        membership, components.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    return doc_components.selectExpr(
        "doc_id", "n_shingles", "coalesce(leader, doc_id) AS component_id", "class_id"
    )


def jaccard_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs ``(a, b, similarity)`` of distinct sets, with ``a < b``, and each row's ``class_id``.

    Matching and edge cases are the same as in ``jaccard_components``. The number of pairs is quadratic in cluster
    size, so prefer that function when only the clusters are needed.
    """
    join = _SimilarityJoin.prepare(docs, width, threshold, block_shingles, shard_bytes)
    tiled = replicate_to_tiles(
        join.members().withColumn("block", assign_random_block("digest")),
        col("n_blocks"),
    )
    return (
        join.links(tiled, spanning=False).filter("a < b").distinct(),
        join.membership(),
    )
