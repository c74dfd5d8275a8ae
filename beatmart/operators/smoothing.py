"""Smoothing of node values over a graph.

The smoothed values solve a linear system, computed by Chebyshev iteration. This needs about half as
many iterations as plain averaging, and its error bound determines the iteration count in advance.
Each iteration is one join and one aggregation.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, sqrt, when

from beatmart.functions.rates import clamp
from beatmart.operators.components import symmetrize_edges
from beatmart.operators.joins import broadcast_if_small
from beatmart.storage.scratch import (
    materialize,
    materialize_as_table,
    materialize_with_aggregates,
)

_CHECKPOINT_INTERVAL = 5


def _build_directed_edges(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Build ``source`` to ``node`` edges in both directions, limited to nodes in ``values``."""
    directed_edges = symmetrize_edges(edges.toDF("node", "source"), "node", "source")
    for endpoint in ("node", "source"):
        directed_edges = directed_edges.join(
            values.select(col("node").alias(endpoint)), endpoint, "left_semi"
        )
    return materialize(directed_edges)


def _build_transition_weights(
    nodes: DataFrame, directed_edges: DataFrame, neighbour_weight: float
) -> DataFrame:
    """Add a ``weight`` per edge, plus a self-loop per node with its retained value (``own_part``)."""
    value = col("value")
    degree = col("neighbours")
    retained_value = when(degree > 0, (1 - neighbour_weight) * value).otherwise(value)
    self_loops = nodes.select(
        "node", col("node").alias("source"), retained_value.alias("own_part")
    )
    weight = (neighbour_weight / degree).alias("weight")
    weighted_edges = directed_edges.join(nodes, "node").select("node", "source", weight)
    return self_loops.unionByName(weighted_edges, allowMissingColumns=True)


def _update_estimates(
    state: DataFrame, transitions: DataFrame, momentum: float
) -> DataFrame:
    """Compute the next ``estimate`` for each ``source``, moving the current one to ``before``."""
    is_self_loop = col("weight").isNull()
    current = F.max(when(is_self_loop, col("estimate")))
    previous = F.max(when(is_self_loop, col("before")))
    averaged = F.sum(coalesce(col("weight") * col("estimate"), "own_part"))
    estimate = previous + momentum * (averaged - previous)
    incoming = state.join(transitions, "source").groupBy(col("node").alias("source"))
    return incoming.agg(estimate.alias("estimate"), current.alias("before"))


def smooth(
    values: DataFrame,
    edges: DataFrame,
    neighbour_weight: float = 0.5,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Solve for values that blend each node's input with the mean of its neighbours' results.

    ``values`` must be materialized and have ``node`` and ``value`` columns. ``edges`` has two
    columns and lists each pair of nodes once. The result adds ``neighbours`` and ``smoothed``,
    which is within ``tolerance`` of the exact solution. Isolated nodes keep their input value.
    """
    directed_edges = _build_directed_edges(values, edges)
    value = col("value")
    degrees = directed_edges.groupBy("node").agg(count("*").alias("neighbours"))
    nodes, stats = materialize_with_aggregates(
        values.join(degrees, "node", "left").fillna(0, "neighbours"),
        first_error=sqrt(F.sum(col("neighbours") * value * value)),
        lowest=F.min(value),
        highest=F.max(value),
    )
    transitions = broadcast_if_small(
        _build_transition_weights(nodes, directed_edges, neighbour_weight)
    )
    required_reduction = max((stats["first_error"] or 0) / tolerance, 1)
    num_iterations = math.ceil(
        math.acosh(required_reduction) / math.acosh(1 / neighbour_weight)
    )

    state = nodes.select("node", value, value).toDF("source", "estimate", "before")
    momentum = 1.0
    for iteration in range(num_iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            state = materialize_as_table(state)
        state = _update_estimates(state, transitions, momentum)
        momentum = 1 / (1 - neighbour_weight**2 * momentum / (4 if iteration else 2))

    smoothed = clamp(col("estimate"), stats["lowest"], stats["highest"]).alias(
        "smoothed"
    )
    return nodes.join(state.select(col("source").alias("node"), smoothed), "node")
