"""Connected components by iterative graph contraction.

Follows Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions"
(2018). Each iteration merges nodes that choose the same representative. This shrinks even a long
chain by a constant factor, so the number of iterations is logarithmic in the graph's size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from beatmart.operators.joins import skew_aware_left_join
from beatmart.session import ship_module_by_value
from beatmart.storage.scratch import materialize_as_table

ship_module_by_value(__name__)

# Config key and default for the maximum number of edges to process in a single task.
EDGES_PER_TASK_CONF = ("spark.beatmart.edgesPerTask", "500000")


def _find_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("a", "b") for batch in batches]
    )
    nodes = pc.unique(endpoints)
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    yield pa.record_batch(
        {"node": nodes, "component": nodes.take(_find_roots(left, right, len(nodes)))}
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_as_table(canonical_edges.distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    candidate = least(
        *(
            struct(xxhash64(lit(seed), side), col(side).alias("node"))
            for side in ("a", "b")
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Expand each undirected edge into one row per direction."""
    forward = struct(src, dst)
    reverse = struct(col(dst).alias(src), col(src).alias(dst))
    return edges.select(inline(array(forward, reverse)), *edges.drop(src, dst).columns)


def map_nodes_to_components(
    df: DataFrame, node_col: str, labels: DataFrame
) -> DataFrame:
    """Replace the nodes in a column with their components, leaving unlabelled nodes unchanged.

    Hubs and giant components are hot keys in this join, so they are salted.
    """
    joined = skew_aware_left_join(df, labels.toDF(node_col, "_label"), node_col)
    return joined.withColumn(node_col, coalesce("_label", node_col)).select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that is connected to another.

    ``edges`` has two columns of the same scalar type. Each component is identified by an arbitrary
    one of its nodes. The graph is contracted until at most ``edges_per_task`` edges remain
    (read from the session config by default), which are then processed in a single task.
    """
    if edges_per_task is None:
        edges_per_task = int(edges.sparkSession.conf.get(*EDGES_PER_TASK_CONF))
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    mappings = []
    while edges.count() > edges_per_task:
        mappings.append(
            materialize_as_table(_choose_representatives(edges, seed=len(mappings)))
        )
        edges = _deduplicate_edges(
            map_nodes_to_components(
                map_nodes_to_components(edges, "a", mappings[-1]), "b", mappings[-1]
            )
        )

    schema = edges.toDF("node", "component").schema
    labels = edges.coalesce(1).mapInArrow(_label_components_locally, schema)
    for mapping in reversed(mappings):
        labels = map_nodes_to_components(mapping, "component", labels)
    return labels


def with_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add each node's ``component``; an isolated node forms its own component."""
    labels = connected_components(edges).withColumnRenamed("node", key)
    return nodes.join(labels, key, "left").withColumn(
        "component", coalesce("component", key)
    )
