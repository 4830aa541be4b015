"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are written to the shared checkpoint directory to truncate lineage, so
losing an executor only requires recomputing from the last checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import join_skewed
from tickertone.sources.workspace import materialize

_STEPS_PER_CHECKPOINT = 8


def symmetrize_edges(
    edges: DataFrame, src_column: str, dst_column: str, *extra_columns: str
) -> DataFrame:
    """Expand each undirected edge into two directed (``node``, ``peer``) rows."""
    directed_pairs = F.arrays_zip(
        F.array(src_column, dst_column), F.array(dst_column, src_column)
    )
    return edges.select(F.inline(directed_pairs).alias("node", "peer"), *extra_columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    node, peer = F.col("node"), F.col("peer")
    adjacency = symmetrize_edges(edges, "node", "root")
    min_neighbours = adjacency.groupBy(node).agg(
        F.least(node, F.min(peer)).alias("root")
    )
    return join_skewed(adjacency.filter(peer > node), min_neighbours, ["node"]).select(
        peer.alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    root = F.col("root")
    min_neighbour = F.col("smallest")
    relinked_node = F.when(root == min_neighbour, F.col("node")).otherwise(root)
    return (
        join_skewed(
            edges, edges.groupBy("node").agg(F.min(root).alias("smallest")), ["node"]
        )
        .select(relinked_node.alias("node"), min_neighbour.alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_away", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_away").alias("points_away"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points_away") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    Alternating large-star and small-star steps shortens paths geometrically and never collects a
    neighbourhood in one task (Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014).
    """
    edges = input_edges.filter(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("root"),
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges


def _chebyshev_factors(spectral_radius: float) -> Iterator[float]:
    """Yield Chebyshev extrapolation factors for an iteration with eigenvalues bounded by ``spectral_radius``."""
    yield 1.0
    factor = 2.0
    while True:
        factor = 4.0 / (4.0 - spectral_radius**2 * factor)
        yield factor


def blend_with_peers(
    node_values: DataFrame,
    edges: DataFrame,
    graph_keys: Sequence[str],
    peer_share: float,
    tolerance: float,
) -> DataFrame:
    """Solve ``blended = (1 - peer_share) * own + peer_share * (weighted mean of the peers' blended)``.

    ``node_values`` has ``node`` and ``own``; ``edges`` has ``node``, ``peer`` and a symmetric ``weight``.
    Each combination of the ``graph_keys`` columns is a separate graph. The result has ``peers`` and
    ``blended``, accurate to within ``tolerance``, for every node that has an edge.

    Symmetric weights keep the eigenvalues of a plain averaging step real and bounded by ``peer_share``,
    so Chebyshev semi-iteration applies and needs about half as many shuffles (Golub and Varga, 1961).
    """
    if not 0 <= peer_share < 1:
        raise ValueError(f"peer_share must be at least 0 and below 1, got {peer_share}")
    node_keys = [*graph_keys, "node"]
    weight = F.col("weight")
    value = F.col("value")
    own_value = F.col("own")
    is_self_loop = F.col("node") == F.col("peer")
    connected_nodes = node_values.join(edges, node_keys, "left_semi").select(
        *node_keys, own_value
    )
    # Self-loops pass each node's own values through the join, so an iteration reads the state only once.
    edges_with_loops = materialize(
        edges.unionByName(
            connected_nodes.withColumn("peer", F.col("node")), allowMissingColumns=True
        ),
        "edges",
    )
    state = edges_with_loops.filter(is_self_loop).select(
        *node_keys, own_value.alias("value"), own_value.alias("last_value")
    )
    weighted_average = (
        F.max(own_value) * (1.0 - peer_share)
        + F.sum(weight * value) / F.sum(weight) * peer_share
    )
    aggregations = [
        weighted_average.alias("blended"),
        F.count(weight).alias("peers"),
        F.max(F.when(is_self_loop, value)).alias("last_value"),
        F.max(F.when(is_self_loop, F.col("last_value"))).alias("older_value"),
    ]
    message_columns = [
        *graph_keys,
        F.col("node").alias("peer"),
        value,
        F.col("last_value"),
    ]
    blended = F.col("blended")
    older_value = F.col("older_value")
    factors = _chebyshev_factors(peer_share)
    error_bound = math.inf
    while error_bound > tolerance:
        for factor in islice(factors, _STEPS_PER_CHECKPOINT):
            state = (
                edges_with_loops.join(
                    state.select(message_columns), [*graph_keys, "peer"]
                )
                .groupBy(node_keys)
                .agg(*aggregations)
            )
            state = state.withColumn(
                "value", older_value + (blended - older_value) * factor
            )
        state = materialize(state, "blend")
        # Averaging is a contraction, so its last update bounds the distance to the solution.
        max_delta = (
            state.agg(F.max(F.abs(blended - F.col("last_value")))).first()[0] or 0.0
        )
        error_bound = max_delta * peer_share / (1.0 - peer_share)
    return state.select(*node_keys, "peers", blended)
