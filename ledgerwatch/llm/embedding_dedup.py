"""Near-duplicate vector detection with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash rotates a vector with three rounds of random sign flips and the fast Hadamard transform, then returns the
nearest signed axis. A table's bucket key combines several hashes. With multi-probe, a vector also checks the buckets
where its least confident hashes take their second-nearest axis. Vectors that collide in a bucket are compared exactly,
tile by tile (see ``tiles``).

Two optimizations limit the number of comparisons. Data concentrated around a common direction gets more hashes per
bucket, and more tables to preserve recall. The *core* of a large group, meaning the vectors within half the threshold
angle of its centroid, is a clique by the triangle inequality, so its edges are counted without comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    struct,
    xxhash64,
)

from ledgerwatch.functions.arrays import matrix_to_list_array, list_array_to_matrix
from ledgerwatch.llm.shards import materialize_compressed
from ledgerwatch.llm.text import flat, mix64
from ledgerwatch.llm.tiles import apply_to_tiles, replicate_to_unresolved_tiles
from ledgerwatch.operators.graph import connected_components, label_components
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.scratch import release

_ROTATION_ROUNDS = 3
_MIN_PADDED_WIDTH = 32
_BUCKETS_PER_VECTOR = 64
_CALIBRATION_PAIRS = 2000
_VALUES_PER_STEP = 2**17

# Add hashes while each cuts the cost by 20% and the calibration pairs can still estimate the number of tables needed.
# A candidate's vector is shuffled and compared with its whole bucket, which costs as much as many hashes.
_MIN_COST_SAVING = 0.2
_MAX_TABLES = 512
_HASHES_PER_CANDIDATE = 32
_CALIBRATION_COSINES = np.linspace(0, 1, 21)

# Vectors this close to a core's boundary are compared explicitly, so that rounding cannot create a false edge.
_CORE_MARGIN = 1e-9

# The probes for all tables are several times larger than the vectors, so only a few tables are on disk at once.
# Small inputs process more tables per pass to amortize the startup overhead.
_TABLES_PER_PASS = 4
_MIN_PROBES_PER_PASS = 2**20


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column. The column length must be a power of two."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        transformed = np.empty_like(columns)
        np.add(columns[:half], columns[half:], out=transformed[0::2])
        np.subtract(columns[:half], columns[half:], out=transformed[1::2])
        columns = transformed
    return columns


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _padded_width(dimension: int) -> int:
    return max(1 << (dimension - 1).bit_length(), _MIN_PADDED_WIDTH)


def _generate_calibration_pairs(
    dimension: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(0).normal(
        size=(2, _CALIBRATION_PAIRS, max(dimension, 2))
    )
    base = _l2_normalize(base)
    orthogonal = _l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + (1 - cosine**2) ** 0.5 * orthogonal


def _estimate_false_collision_rates(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Estimate the single-hash collision probability for each pair in ``sample`` that is below ``threshold``."""
    single_hash = CrossPolytopeHash(n_tables=1, n_hashes=1, n_probes=1)
    rates = []
    for cosine in _CALIBRATION_COSINES:
        a, b = (
            single_hash.buckets(side, [0])
            for side in _generate_calibration_pairs(sample.shape[1], cosine)
        )
        rates.append((a == b).mean())
    cosines = _l2_normalize(sample) @ _l2_normalize(sample).T
    np.fill_diagonal(cosines, np.inf)
    return np.interp(cosines, _CALIBRATION_COSINES, rates) * (cosines < threshold)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH with ``n_tables`` tables, each using ``n_hashes`` hashes and ``n_probes`` probes per vector."""

    n_tables: int
    n_hashes: int
    n_probes: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_vectors: int, dimension: int, threshold: float, recall: float
    ) -> CrossPolytopeHash:
        """Choose enough hashes to separate random vectors, and enough tables to reach ``recall`` at ``threshold``."""
        n_hashes = max(
            ceil(
                log(
                    _BUCKETS_PER_VECTOR * max(n_vectors, 1),
                    2 * _padded_width(dimension),
                )
            ),
            2,
        )
        return cls._with_recall(n_hashes, dimension, threshold, recall)

    @classmethod
    def fitted(
        cls, n_vectors: int, sample: np.ndarray, threshold: float, recall: float
    ) -> CrossPolytopeHash:
        """Start from ``tuned`` and add hashes while they reduce the estimated cost for the median vector of ``sample``.

        The sample affects only the cost. Recall is independent of the data.
        """
        collision_rates = _estimate_false_collision_rates(sample, threshold)

        def estimate_cost(lsh: CrossPolytopeHash) -> float:
            candidates = (
                n_vectors
                * lsh.n_probes
                * np.median((collision_rates**lsh.n_hashes).mean(axis=1))
            )
            return lsh.n_tables * (lsh.n_hashes + _HASHES_PER_CANDIDATE * candidates)

        best = cls.tuned(n_vectors, sample.shape[1], threshold, recall)
        while True:
            finer = cls._with_recall(
                best.n_hashes + 1, sample.shape[1], threshold, recall
            )
            if finer.n_tables > _MAX_TABLES or estimate_cost(finer) > (
                1 - _MIN_COST_SAVING
            ) * estimate_cost(best):
                return best
            best = finer

    @classmethod
    def _with_recall(
        cls, n_hashes: int, dimension: int, threshold: float, recall: float
    ) -> CrossPolytopeHash:
        """Choose ``n_tables`` to reach ``recall``. Per-table recall is data-independent, so random pairs estimate it."""
        single_table = cls(1, n_hashes, n_probes=min(n_hashes + 1, 4))
        a, b = (
            single_table.buckets(side, [0])
            for side in _generate_calibration_pairs(dimension, threshold)
        )
        table_recall = np.clip(
            ((a[:, :1] == b) | (b[:, :1] == a)).any(axis=1).mean(),
            1 / _CALIBRATION_PAIRS,
            0.9,
        )
        return replace(
            single_table, n_tables=ceil(log(1 - recall) / log(1 - table_recall))
        )

    def buckets(self, vectors: np.ndarray, tables: Sequence[int]) -> np.ndarray:
        """Return the home bucket, then the probed buckets, per vector and table. Buckets are specific to a dimension."""
        n, dimension = vectors.shape
        width = _padded_width(dimension)
        padded = np.zeros((width, 1, n), np.float32)
        padded[:dimension, 0] = _l2_normalize(vectors).T
        shape = (self.n_tables, _ROTATION_ROUNDS, width, self.n_hashes, 1)
        sign_flips = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        table_buckets = []
        for table in tables:
            rotated = padded
            for signs in sign_flips[table]:
                rotated = hadamard_transform(rotated * signs)
            hash_offset = (dimension * self.n_tables + table) * self.n_hashes
            table_buckets.append(self._probes(rotated, hash_offset))
        return np.concatenate(table_buckets).T.view(np.int64)

    def _probes(self, rotated: np.ndarray, hash_offset: int) -> np.ndarray:
        abs_coords = np.abs(rotated)
        vertex_hashes = []
        magnitudes = []
        for _ in ("nearest", "second nearest"):
            axis = abs_coords.argmax(axis=0, keepdims=True)
            value = np.take_along_axis(rotated, axis, 0)[0]
            np.put_along_axis(abs_coords, axis, -1, 0)
            vertex = (
                2 * axis[0]
                + (value < 0)
                + ((hash_offset + np.arange(self.n_hashes)[:, None]) << 32)
            )
            vertex_hashes.append(mix64(vertex.view(np.uint64)))
            magnitudes.append(np.abs(value))
        home_bucket = vertex_hashes[0].sum(axis=0, keepdims=True)
        least_confident = np.argsort(magnitudes[0] - magnitudes[1], axis=0)[
            : self.n_probes - 1
        ]
        return np.concatenate(
            [
                home_bucket,
                home_bucket
                + np.take_along_axis(
                    vertex_hashes[1] - vertex_hashes[0], least_confident, 0
                ),
            ]
        )

    def column(self, embedding_col: str, tables: Sequence[int]) -> Column:
        """Apply ``buckets`` to a column of finite, non-zero vectors using an Arrow UDF."""

        def hash_batch(vectors: pa.Array) -> pa.Array:
            lengths = vectors.value_lengths().to_numpy()
            buckets = np.empty((len(vectors), len(tables) * self.n_probes), np.int64)
            for length in np.unique(lengths).tolist():
                same_length_rows = np.flatnonzero(lengths == length)
                n_chunks = ceil(
                    len(same_length_rows)
                    * _padded_width(length)
                    * self.n_hashes
                    / _VALUES_PER_STEP
                )
                for rows in np.array_split(
                    same_length_rows, min(n_chunks, len(same_length_rows))
                ):
                    buckets[rows] = self.buckets(
                        list_array_to_matrix(vectors.take(rows)), tables
                    )
            return matrix_to_list_array(buckets)

        return arrow_udf(hash_batch, "array<long>")(embedding_col)


def _shares_earlier_bucket(leaders: pa.ListArray, leader: int) -> np.ndarray:
    """Return a mask of the pairs that also share a bucket with a smaller leader, where their edge is counted instead."""
    values = leaders.flatten().to_numpy()
    rows = np.repeat(np.arange(len(leaders)), leaders.value_lengths().to_numpy())
    earlier_leaders, columns = np.unique(values[values < leader], return_inverse=True)
    membership = np.zeros((len(leaders), len(earlier_leaders)), np.float32)
    membership[rows[values < leader], columns] = 1
    membership = membership[:, membership.sum(axis=0) > 1]
    return membership @ membership.T > 0


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> dict[str, np.ndarray]:
    """For each vector with edges counted in this tile, return its edge count and a representative of its component."""
    vectors = _l2_normalize(list_array_to_matrix(tile["embedding"]))
    blocks = tile["block"].to_numpy()
    adjacency = np.triu(vectors @ vectors.T >= threshold, 1)
    if tile["low"][0] != tile["high"][0]:
        adjacency &= blocks[:, None] != blocks
    if adjacency.any():
        in_core = tile["in_core"].to_numpy(zero_copy_only=False)
        adjacency &= ~(in_core[:, None] & in_core)
        adjacency &= ~_shares_earlier_bucket(tile["leaders"], tile["leader"][0].as_py())
    n_edges = (adjacency | adjacency.T) @ tile["copies"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    has_edges = n_edges > 0
    component_labels = label_components(len(tile), np.array(np.nonzero(adjacency)))[
        has_edges
    ]
    return {
        "form": tile["form"].to_numpy()[has_edges],
        "n_links": n_edges[has_edges],
        "a": ids[has_edges],
        "b": ids[component_labels],
    }


def _find_bucket_collisions(
    distinct_df: DataFrame, lsh: CrossPolytopeHash, tables: Sequence[int]
) -> DataFrame:
    """Return each distinct vector's ID (``form``) with the ``leader`` of every bucket where it collides in ``tables``."""
    probes_df = distinct_df.select(
        "form",
        "vec_id",
        posexplode(lsh.column("embedding", tables)).alias("probe", "bucket"),
    )
    probes_df = materialize_compressed(
        probes_df.selectExpr(
            "form", "bucket", f"IF(probe % {lsh.n_probes} = 0, vec_id, NULL) AS at_home"
        )
    )
    buckets_df = probes_df.groupBy("bucket").agg(
        F.min("at_home").alias("leader"), count("*").alias("size")
    )
    matched_df = lookup(
        probes_df,
        buckets_df.filter("size > 1 AND leader IS NOT NULL"),
        "bucket",
        "inner",
    )
    collisions_df = materialize_compressed(
        matched_df.select("form", "leader").distinct()
    )
    release(probes_df)
    return collisions_df


def _assign_bucket_leaders(
    distinct_df: DataFrame, n_distinct: int, lsh: CrossPolytopeHash
) -> DataFrame:
    """Return each distinct vector that has a collision, with its bucket ``leaders`` and the smallest as ``family``."""
    tables_per_pass = max(
        _TABLES_PER_PASS, _MIN_PROBES_PER_PASS // max(n_distinct * lsh.n_probes, 1)
    )
    pass_dfs = [
        _find_bucket_collisions(distinct_df, lsh, tables)
        for tables in batched(range(lsh.n_tables), tables_per_pass)
    ]
    collisions_df = reduce(DataFrame.union, pass_dfs)
    leaders = collisions_df.groupBy("form").agg(
        collect_set("leader").alias("leaders"), F.min("leader").alias("family")
    )
    leaders = materialize_compressed(leaders.join(distinct_df, "form"))
    release(*pass_dfs)
    return leaders


def _fit_lsh(
    distinct_df: DataFrame,
    n_distinct: int,
    threshold: float,
    recall: float,
    sample_rows: int,
) -> CrossPolytopeHash:
    """Fit the LSH parameters on the ``sample_rows`` lowest-hash vectors, using only their most common dimension."""
    embeddings = flat(
        distinct_df.orderBy(xxhash64("embedding"))
        .limit(sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if not len(embeddings):
        return CrossPolytopeHash.tuned(0, 1, threshold, recall)
    lengths = embeddings.value_lengths().to_numpy()
    sample = list_array_to_matrix(
        embeddings.filter(lengths == np.bincount(lengths).argmax())
    )
    return CrossPolytopeHash.fitted(n_distinct, sample, threshold, recall)


def _with_unit_vector(vectors_df: DataFrame) -> DataFrame:
    """Add ``direction``, the L2-normalized embedding. Values are scaled first so that squaring cannot overflow."""
    return (
        vectors_df.withColumn(
            "peak",
            expr("double(greatest(array_max(embedding), -array_min(embedding)))"),
        )
        .withColumn(
            "norm",
            expr("sqrt(aggregate(embedding, 0d, (sum, x) -> sum + pow(x / peak, 2)))"),
        )
        .withColumn(
            "divisors", expr("array_repeat(struct(peak, norm), size(embedding))")
        )
        .withColumn(
            "direction",
            expr("zip_with(embedding, divisors, (x, by) -> x / by.peak / by.norm)"),
        )
    )


def _find_dense_cores(
    candidates: DataFrame, threshold: float, size_cutoff: int
) -> DataFrame:
    """Count the edges within the core of each ``family`` larger than ``size_cutoff``, in the ``_verify_tile`` schema."""
    large_groups_df = (
        candidates.groupBy("family").count().filter(col("count") > size_cutoff)
    )
    members_df = _with_unit_vector(
        lookup(candidates, large_groups_df, "family", "left_semi")
    )
    centroids_df = materialize_compressed(
        members_df.select("family", posexplode_outer("direction").alias("axis", "x"))
        .groupBy("family", "axis")
        .agg(avg("x").alias("x"))
        .groupBy("family")
        .agg(
            expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
            expr("sqrt(sum(x * x)) AS radius"),
        )
    )
    dot_product = expr(
        "aggregate(zip_with(direction, centre, (x, c) -> x * c), 0d, (sum, x) -> sum + x)"
    )
    cos_half_angle = ((1 + threshold) / 2) ** 0.5 + _CORE_MARGIN
    core_members_df = lookup(members_df, centroids_df, "family", "inner").filter(
        dot_product > cos_half_angle * col("radius")
    )
    core_members_df = materialize_compressed(
        core_members_df.select("family", "form", "vec_id", "copies")
    )
    totals_df = core_members_df.groupBy("family").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("b")
    )
    cores_df = materialize_compressed(
        lookup(core_members_df, totals_df, "family").selectExpr(
            "form", "total - copies AS n_links", "vec_id AS a", "b"
        )
    )
    release(centroids_df, core_members_df)
    return cores_df


def _count_edges(candidates: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Count each edge once, in the bucket with the smallest leader that contains both endpoints.

    Two vectors with the same ``family`` are therefore compared only in that bucket, and never if both are in its core.
    """
    cores_df = _find_dense_cores(candidates, threshold, block_rows)
    members_df = (
        candidates.join(cores_df.selectExpr("form", "true AS is_core"), "form", "left")
        .withColumns(
            {"leader": explode("leaders"), "weight": lit(1), "is_guest": lit(False)}
        )
        .withColumn("in_core", expr("is_core IS NOT NULL AND family = leader"))
        .withColumn("circle", expr("IF(in_core OR family < leader, family, NULL)"))
    )
    tiled_df, tile_plans = replicate_to_unresolved_tiles(members_df, "form", block_rows)
    columns = ["block", "form", "vec_id", "copies", "in_core", "leaders", "embedding"]
    schema = "form long, n_links long, a long, b long"
    edges_df = materialize_compressed(
        apply_to_tiles(
            tiled_df, columns, lambda tile: _verify_tile(tile, threshold), schema
        ).union(cores_df)
    )
    release(cores_df, tile_plans)
    return edges_df


def _hash_embedding() -> Column:
    """Return a 128-bit hash of ``embedding``, used as a join key to avoid shuffling the vectors themselves."""
    return struct(
        *[xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low")]
    ).alias("digest")


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_rows: int = 512,
    sample_rows: int = 1000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors_df``.

    Two ``embedding`` values match if their cosine similarity, in double precision, is at least ``threshold``. There are
    no false positives. A pair exactly at the threshold is found with probability ``recall``, a more similar pair with
    higher probability, and identical vectors always. ``component_id`` is the smallest ``vec_id`` in the connected
    component, and only that vector is ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing, and vectors of different
    dimensions never match. A row with a null ``vec_id`` matches nothing, has no component and is kept. Duplicate rows
    match each other. Other columns are ignored.

    Edges are counted within tiles of ``block_rows`` by ``block_rows`` vectors and are never materialized as rows. The
    runtime for a group is proportional to its size times the number of its distinct vectors outside the core. The LSH
    parameters are fitted on at most ``sample_rows`` vectors, but every vector is hashed.
    """
    is_valid = expr(
        """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
           AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    ).eqNullSafe(True)
    input_df = vectors_df.select(col("vec_id").cast("long"), "embedding")
    distinct_df = materialize_compressed(
        input_df.filter(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        .withColumn("form", monotonically_increasing_id())
    )
    n_distinct = distinct_df.count()
    candidates = _assign_bucket_leaders(
        distinct_df,
        n_distinct,
        _fit_lsh(distinct_df, n_distinct, threshold, recall, sample_rows),
    )
    edges_df = _count_edges(candidates, threshold, block_rows)
    release(candidates)

    components_df = (
        distinct_df.join(
            edges_df.groupBy("form").agg(F.sum("n_links").alias("n_links")),
            "form",
            "left",
        )
        .join(
            connected_components(edges_df).withColumnRenamed("node", "vec_id"),
            "vec_id",
            "left",
        )
        .withColumn("digest", _hash_embedding())
        .selectExpr(
            "digest",
            "nvl(n_links, 0) + copies - 1 AS n_links",
            "nvl(leader, vec_id) AS component_id",
        )
    )
    valid_df = lookup(
        input_df.filter(is_valid).select("vec_id", _hash_embedding()),
        components_df,
        "digest",
    ).drop("digest")
    invalid_df = input_df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_df.union(invalid_df).withColumn(
        "kept", expr("vec_id <=> component_id")
    )
