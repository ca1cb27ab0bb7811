"""Connected components and shortest paths over edge tables. Each iteration is materialized to truncate lineage."""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, pmod, xxhash64

from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.scratch import materialize, materialize_and_measure, release

EDGES_PER_TASK = 1_000_000

# Caps routes around a cycle, which double in length every iteration. No shortest route is this long.
_MAX_ROUTE_LENGTH = 2**31 - 1


def label_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, given 0-based IDs and a 2 x n array of edges."""
    parent = np.arange(n_nodes)
    while ((roots := parent[edges])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node in its component, using only this partition's edges."""

    def concat_endpoints(prefix: str) -> pa.Array:
        return pa.concat_arrays(
            [*edges[f"{prefix}a"].chunks, *edges[f"{prefix}b"].chunks]
        )

    endpoints = concat_endpoints("").dictionary_encode()
    ranks = concat_endpoints("rank_").take(
        np.unique(endpoints.indices, return_index=True)[1]
    )
    by_rank = pc.sort_indices(ranks).to_numpy()
    roots = by_rank[
        label_components(
            len(ranks), np.argsort(by_rank)[endpoints.indices].reshape(2, -1)
        )
    ]
    nodes = endpoints.dictionary
    return pa.table(
        {
            "node": nodes.take(by_rank),
            "leader": nodes.take(roots),
            "rank": ranks.take(roots),
        }
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component (``leader``).

    Edges ``(a, b)`` are undirected. Nodes that only have self-loops are omitted.

    Each iteration hashes the edges into partitions of about ``edges_per_task``, ranks the nodes randomly, maps every
    node to its lowest-ranked root across partitions, and contracts the graph. This removes a constant fraction of the
    nodes, so the number of iterations is logarithmic in a component's size, regardless of its diameter.
    """
    node_type = dict(edges.dtypes)["a"]
    root_mappings, to_release = [], []
    while True:
        edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_and_measure(edges, n=count("*"))
        release(*to_release)
        to_release = [edges]
        n_partitions = max(ceil(metrics["n"] / edges_per_task), 1)
        ranks = {
            f"rank_{endpoint}": (
                xxhash64(lit(len(root_mappings)), endpoint)
                if n_partitions > 1
                else col(endpoint)
            )
            for endpoint in "ab"
        }
        ranked = edges.withColumns(
            {**ranks, "part": pmod(xxhash64("a", "b"), n_partitions)}
        )
        schema = f"node {node_type}, leader {node_type}, rank {dict(ranked.dtypes)['rank_a']}"
        roots = ranked.groupBy("part").applyInArrow(_find_local_roots, schema)
        if n_partitions == 1:
            break
        roots = materialize(
            roots.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
        )
        root_mappings.append(roots)
        for endpoint in "ab":
            joined = lookup(
                edges, roots.withColumnRenamed("node", endpoint), endpoint, "inner"
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)

    result = materialize(roots.drop("rank"))
    if root_mappings:
        to_release.append(result)
        for roots in reversed(root_mappings):
            final_roots = result.selectExpr("node AS leader", "leader AS final_leader")
            result = lookup(roots, final_roots, "leader").selectExpr(
                "node", "coalesce(final_leader, leader) AS leader"
            )
        min_nodes = result.groupBy("leader").agg(F.min("node").alias("smallest"))
        result = materialize(
            lookup(result, min_nodes, "leader").selectExpr("node", "smallest AS leader")
        )
    release(*to_release, *root_mappings)
    return result


def _summarize_routes(routes: DataFrame, shortest: int) -> DataFrame:
    """Return each node's best complete route and its successor, if it has exactly one.

    A node is ``settled`` once no partial route can match or improve on its best route.
    """
    nodes = routes.groupBy(col("source").alias("node")).agg(
        expr("min(struct(length, target)) FILTER (WHERE via IS NULL) AS best"),
        expr("min(length) FILTER (WHERE via IS NOT NULL) AS step"),
        expr("IF(min(via) = max(via), min(via), NULL) AS only_next"),
    )
    return nodes.withColumn(
        "settled", expr(f"step IS NULL OR (step + {shortest} > best.length) IS TRUE")
    )


def _extend_routes(routes: DataFrame, nodes: DataFrame) -> DataFrame:
    unsettled = nodes.filter("NOT settled")
    partial = routes.filter("via IS NOT NULL").join(
        unsettled.selectExpr("node AS source"), "source", "left_semi"
    )

    chain_nodes = unsettled.filter("only_next IS NOT NULL").withColumnRenamed(
        "node", "via"
    )
    shortcuts = partial.join(chain_nodes, "via", "left").selectExpr(
        "source",
        """stack(2, coalesce(only_next, via), length + coalesce(step, 0), NULL,
                    NULL, length + best.length, best.target) AS (via, length, target)""",
    )
    resolved = (
        shortcuts.filter("via IS NOT NULL")
        .join(nodes.withColumnRenamed("node", "via"), "via")
        .selectExpr(
            "source",
            "IF(settled, NULL, via) AS via",
            "length + IF(settled, best.length, 0) AS length",
            "IF(settled, best.target, NULL) AS target",
        )
    )
    complete = unsettled.selectExpr("node AS source", "NULL AS via", "best.*")
    extended = resolved.unionByName(shortcuts.filter("via IS NULL")).unionByName(
        complete
    )
    return extended.filter(f"length <= {_MAX_ROUTE_LENGTH} AND NOT source <=> via")


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` and its distance in ``hops`` for each ``node`` that is or can reach a target.

    Edges ``(source, destination)`` are directed. ``targets`` has a single column, ``node``, with no duplicates. Ties
    are broken by choosing the smallest target.

    A route is either complete or partial, continuing ``via`` another node. Each iteration settles at least the next
    level of a breadth-first search and drops its edges. Partial routes also use pointer jumping to skip nodes with a
    single successor, which doubles the distance covered along chains without adding edges.
    """
    target_lookup = targets.selectExpr("node AS destination", "node AS target")
    routes = (
        lookup(edges, targets.selectExpr("node AS source"), "source", "left_anti")
        .filter("source <> destination")
        .transform(lookup, target_lookup, "destination")
        .selectExpr(
            "source",
            "IF(target IS NULL, destination, NULL) AS via",
            "1L AS length",
            "target",
        )
    )
    results = [targets.selectExpr("node", "0 AS hops", "node AS target")]
    to_release = []
    while True:
        routes, metrics = materialize_and_measure(
            routes, shortest=expr("min(IF(via IS NULL, length, NULL))")
        )
        release(*to_release)
        to_release = [routes]
        if metrics["shortest"] is None:
            release(routes)
            return reduce(DataFrame.unionByName, results)
        nodes = materialize(_summarize_routes(routes, metrics["shortest"]))
        settled = nodes.filter("settled AND best IS NOT NULL")
        results.append(
            settled.selectExpr("node", "INT(best.length) AS hops", "best.target")
        )
        routes = _extend_routes(routes, nodes)
