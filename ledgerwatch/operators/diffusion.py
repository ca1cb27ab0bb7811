"""Iterative diffusion over a weighted graph. Each iteration shuffles node values but not edges.

Nodes are hashed into *blocks*. A block stores its values in one array, indexed by each node's ``place``. The outgoing
edges of a block form one partition (``part``), or several if high-degree nodes make it too large. Edge partitions are
built once and cached. In each iteration, a partition receives its source block's values and emits one row per
destination block, containing a partial sum for each destination node.
"""

import zlib
from collections.abc import Sequence
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit, sequence

from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.operators.graph import EDGES_PER_TASK
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.scratch import materialize, materialize_and_measure, release

_RELAXATION_FACTOR = 2 / (1 + (1 - 0.5**2) ** 0.5)

# ``places`` holds destination node indices. They are shuffled every iteration, so are delta-encoded and compressed.
_PACKED_EDGE_SCHEMA = "part int, block int, places binary, n_edges array<int>, source array<int>, share array<double>"
_PARTIAL_SUM_SCHEMA = "part int, block int, places binary, heard array<double>"
_STATE_SCHEMA = """
    block int, own array<double>, value array<double>, guess array<double>, last_guess array<double>,
    bound double, least double"""


def _values(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _pack_edges(edges: pa.Table) -> pa.Table:
    """Pack a partition's edges into one row per destination block, sorted by destination node index."""
    edges = edges.sort_by(
        [(name, "ascending") for name in ("block", "place", "source")]
    )
    targets = (
        edges["block"].to_numpy().astype(np.int64) << 32 | edges["place"].to_numpy()
    )
    targets, n_edges = np.unique(targets, return_counts=True)
    blocks, starts, n_targets = np.unique(
        targets >> 32, return_index=True, return_counts=True
    )
    deltas = [
        np.diff(indices, prepend=0).astype(np.int32)
        for indices in np.split(targets & (2**32 - 1), starts[1:])
    ]
    edges_per_block = np.add.reduceat(n_edges, starts)
    return pa.table(
        {
            "part": edges["part"][: len(blocks)],
            "block": blocks.astype(np.int32),
            "places": [
                zlib.compress(block_deltas.tobytes(), 1) for block_deltas in deltas
            ],
            "n_edges": values_to_list_array(n_edges.astype(np.int32), n_targets),
            **{
                name: values_to_list_array(edges[name].to_numpy(), edges_per_block)
                for name in ("source", "share")
            },
        }
    )


def _compute_partial_sums(links: pa.Table, sender: pa.Table) -> pa.Table:
    """Compute an edge partition's contribution to the weighted mean of each destination node."""
    n_edges = _values(links, "n_edges")
    source_values = _values(sender, "guess")[_values(links, "source")]
    sums = np.add.reduceat(
        source_values * _values(links, "share"), np.cumsum(n_edges) - n_edges
    )
    n_targets = links["n_edges"].combine_chunks().value_lengths().to_numpy()
    return links.select(["part", "block", "places"]).append_column(
        "heard", values_to_list_array(sums, n_targets)
    )


def _build_state_table(block: pa.ChunkedArray, **vectors: np.ndarray) -> pa.Table:
    metrics = {
        "bound": [np.abs(vectors["value"] - vectors["last_guess"]).max()],
        "least": [vectors["value"].min()],
    }
    return pa.table(
        {
            "block": block,
            **{
                name: values_to_list_array(vec, [len(vec)])
                for name, vec in vectors.items()
            },
            **metrics,
        }
    )


def _start(nodes: pa.Table) -> pa.Table:
    initial = nodes.sort_by("place")["own"].to_numpy().astype(np.float64)
    return _build_state_table(
        nodes["block"][:1],
        own=initial,
        value=initial,
        guess=initial,
        last_guess=initial,
    )


def _relax_block(state: pa.Table, sums: pa.Table) -> pa.Table:
    """Compute a block's Jacobi update (``value``) and over-relaxed next ``guess``. Sums are added in a fixed order."""
    initial, estimate, prev_estimate = (
        _values(state, name) for name in ("own", "guess", "last_guess")
    )
    mean = np.zeros(len(initial))
    sums = sums.sort_by("part")
    for packed_indices, partial in zip(sums["places"], sums["heard"], strict=True):
        mean[
            np.frombuffer(zlib.decompress(packed_indices.as_py()), np.int32).cumsum()
        ] += partial.values.to_numpy()
    value = (initial + mean) / 2
    relaxed = prev_estimate + _RELAXATION_FACTOR * (value - prev_estimate)
    return _build_state_table(
        state["block"], own=initial, value=value, guess=relaxed, last_guess=estimate
    )


def _block_partition_range(
    block: str, part_offsets: Sequence[int]
) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) of a block's edge partition IDs."""
    return get(lit(part_offsets), block), get(lit(part_offsets), col(block) + 1)


def _build_packed_edges(
    edges: DataFrame, indexed: DataFrame, part_offsets: Sequence[int]
) -> DataFrame:
    """Normalize edge weights per node (``share``), then pack and cache the edges with one ``part`` per partition."""
    sources = indexed.selectExpr(
        "node AS neighbour", "block AS source_block", "place AS source"
    )
    joined = lookup(edges, sources, "neighbour", "inner")
    joined = lookup(
        joined,
        indexed.select("node", "block", "place", "total_weight"),
        "node",
        "inner",
    )
    start, end = _block_partition_range("source_block", part_offsets)
    part = (start + col("block") % (end - start)).alias("part")
    share = expr("weight / total_weight AS share")
    packed = (
        joined.select(part, "block", "place", "source", share)
        .groupBy("part")
        .applyInArrow(_pack_edges, _PACKED_EDGE_SCHEMA)
    )
    cached = packed.repartitionById(part_offsets[-1], "part").persist(
        StorageLevel.DISK_ONLY
    )
    # Populate the cache now: the planner only uses a cached table's partitioning once it is materialized.
    cached.count()
    return cached


def diffuse(
    nodes: DataFrame,
    edges: DataFrame,
    relative_error: float,
    absolute_error: float,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Solve ``value = own / 2 + (weighted mean of the neighbours' values) / 2`` per ``node`` and add ``n_neighbours``.

    ``own`` must be non-negative. ``edges`` must have a ``weight`` for both directions of each ``(node, neighbour)``.

    The weights are symmetric, so over-relaxation reduces the error by a factor of four per iteration, compared with two
    for plain Jacobi iteration. The residual bounds the remaining error and is used to check convergence.
    """
    degrees = edges.groupBy("node").agg(
        expr("count(*) AS n_neighbours"), expr("DOUBLE(sum(weight)) AS total_weight")
    )
    with_degrees, stats = materialize_and_measure(
        nodes.join(degrees, "node", "left").fillna({"n_neighbours": 0}),
        n_edges=F.sum("n_neighbours"),
    )
    isolated = (
        with_degrees.filter("n_neighbours = 0")
        .withColumn("value", col("own"))
        .drop("total_weight")
    )
    if not stats["n_edges"]:
        return isolated

    n_full_tasks = stats["n_edges"] / edges_per_task
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(ceil(n_full_tasks), min(parallelism, ceil(16 * n_full_tasks)))
    indexed = materialize(
        with_degrees.filter("n_neighbours > 0")
        .withColumn("block", expr(f"INT(pmod(xxhash64(node), {n_blocks}))"))
        .withColumn(
            "place", expr("row_number() OVER (PARTITION BY block ORDER BY node) - 1")
        )
    )
    n_edges = dict(indexed.groupBy("block").sum("n_neighbours").collect())
    part_offsets = [
        0,
        *accumulate(
            max(n_edges.get(block, 0) // edges_per_task, 1) for block in range(n_blocks)
        ),
    ]
    packed_edges = _build_packed_edges(edges, indexed, part_offsets)

    state = materialize(
        indexed.select("block", "place", "own")
        .groupBy("block")
        .applyInArrow(_start, _STATE_SCHEMA)
    )
    start, end = _block_partition_range("block", part_offsets)
    while True:
        estimates = state.select(
            explode(sequence(start, end - 1)).alias("part"), "guess"
        )
        estimates = estimates.repartitionById(part_offsets[-1], "part")
        sums = (
            packed_edges.groupBy("part")
            .cogroup(estimates.groupBy("part"))
            .applyInArrow(_compute_partial_sums, _PARTIAL_SUM_SCHEMA)
        )
        by_block = state.drop("value").groupBy("block").cogroup(sums.groupBy("block"))
        prev_state = state
        state, metrics = materialize_and_measure(
            by_block.applyInArrow(_relax_block, _STATE_SCHEMA),
            bound=F.max("bound"),
            least=F.min("least"),
        )
        release(prev_state)
        if not metrics["bound"] > max(
            absolute_error, relative_error * (metrics["least"] - metrics["bound"])
        ):
            packed_edges.unpersist()
            values = state.selectExpr("block", "posexplode(value) AS (place, value)")
            return isolated.unionByName(
                indexed.join(values, ["block", "place"]).select(isolated.columns)
            )
