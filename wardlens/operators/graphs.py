"""Connected components and shortest hop counts, computed by iterating joins until convergence."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import lookup
from wardlens.operators.relational import union_all
from wardlens.sources.scratch import materialize, materialize_all

MAX_STRIDE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to an ``other`` with a representative ``component`` node.

    Uses graph contraction: each iteration merges every node into the minimum of itself and its
    neighbours, then relabels the edges, until none remain. Iterations alternate between natural
    order, which collapses a star in one step, and hash order, which shortens any chain by a
    constant factor. The iteration count is therefore logarithmic in the size of the largest
    component, and no component is ever collected in a single task.
    """
    remaining_edges = materialize(_deduplicate_edges(edges))
    components = None
    for iteration in itertools.count():
        priority = f"xxhash64(other, {iteration})" if iteration % 2 else "0"
        merges = (
            remaining_edges.selectExpr(
                "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
            )
            .groupBy("node")
            .agg(F.expr(f"min(struct({priority} AS priority, other)).other AS merged"))
        )
        if components is None:
            components = merges.withColumnRenamed("merged", "component")
        else:
            components = _relabel(components, "component", merges)
        contracted_edges = _relabel(
            _relabel(remaining_edges, "node", merges), "other", merges
        )
        remaining_edges = materialize(_deduplicate_edges(contracted_edges))
        if remaining_edges.isEmpty():
            return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.filter("node != other")
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )


def _relabel(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined = lookup(rows, merges.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")


def hops_to_nearest_source(
    sources: DataFrame,
    edges: DataFrame,
    graph_keys: Sequence[str],
    category_keys: Sequence[str],
) -> DataFrame:
    """Return the nearest ``source`` and its ``hops`` for each reachable ``node`` and source category.

    ``edges`` holds undirected (``node``, ``other``) pairs. ``graph_keys`` identify the graph and
    ``category_keys`` the source category. Ties resolve to the smallest source. This is a
    multi-source breadth-first search: each iteration expands only the current frontier, and later
    iterations, whose frontiers are smaller, take more hops at a time, up to ``MAX_STRIDE``.
    """
    node_keys = [*graph_keys, *category_keys, "node"]
    adjacency, frontier = materialize_all(
        edges.selectExpr(
            *graph_keys,
            "stack(4, node, other, 1, other, node, 1, node, node, 0, other, other, 0)"
            " AS (node, other, cost)",
        ).distinct(),
        sources.selectExpr(*node_keys, "0 AS hops", "node AS source").distinct(),
    )
    visited_batches, depth, stride = [frontier], 0, 1
    while not frontier.isEmpty():
        reached = frontier
        for _ in range(stride):
            reached = (
                reached.join(adjacency, [*graph_keys, "node"])
                .groupBy(*graph_keys, *category_keys, F.col("other").alias("node"))
                .agg(F.expr("min(struct(hops + cost AS hops, source)) AS best"))
                .select(*node_keys, "best.*")
            )
        # An iteration backtracks at most `stride` hops, so only recent batches can be revisited.
        recently_visited = union_all(visited_batches[-MAX_STRIDE.bit_length() :])
        visited_batches.append(
            materialize(reached.join(recently_visited, node_keys, "left_anti"))
        )
        depth = depth + stride
        stride = min(2 * stride, MAX_STRIDE)
        frontier = visited_batches[-1].filter(f"hops = {depth}")
    return union_all(visited_batches)
