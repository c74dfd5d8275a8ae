"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both
steps rewire edges towards smaller IDs until each component is a star centred on its minimum ID.
Adjacency lists are never collected: each node's minimum neighbour is aggregated and joined back,
with high-degree nodes salted to handle skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from beatmart.operators.joins import MaterializedFrame, lookup, materialize_for_shuffle
from beatmart.storage.scratch import materialize_as_table


def _neighbourhoods(edges: DataFrame) -> MaterializedFrame:
    """Compute each node's degree and neighbourhood minimum; count non-centre, non-leaf nodes."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )
    unconverged_count = count_if((col("least") < col("low")) & (col("degree") > 1))
    return materialize_for_shuffle(
        nodes.withColumnRenamed("node", "low"), unsettled=unconverged_count
    )


def _large_star(edges: DataFrame, neighbourhoods: MaterializedFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum ID in its neighbourhood."""
    joined = lookup(edges, neighbourhoods, ["low"], "degree", null_matches=False)
    return joined.select("high", col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum ID among them."""
    node_stats = edges.groupBy("high").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )
    joined = lookup(
        edges,
        materialize_for_shuffle(node_stats),
        ["high"],
        "degree",
        null_matches=False,
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def star_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every ID except each component's minimum.

    ``raw_edges`` has two ID columns. Self-loops, duplicate edges and edges to null are ignored.
    """
    valid_edges = raw_edges.toDF("a", "b").where(col("a") != col("b"))
    edges = valid_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    while True:
        edges = materialize_as_table(edges.distinct())
        neighbourhoods = _neighbourhoods(edges)
        if not neighbourhoods.aggregates["unsettled"]:
            return edges.toDF("doc_id", "component_id")
        edges = _small_star(_large_star(edges, neighbourhoods))
