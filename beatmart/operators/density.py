"""Exact DBSCAN on weighted positions, by the grid method of Gan and Tao, "DBSCAN Revisited" (2015).

All points in a cell are within the radius of each other. If a cell reaches ``min_weight``, all its
points are therefore core points without any distance checks, and clusters are connected components
of cells rather than points. Neighbour searches only start from cells with fewer than ``min_weight``
points, which bounds the number of pairs per point regardless of density.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from beatmart.functions.geometry import POSITION_COLUMNS
from beatmart.operators.columns import add_other_prefix
from beatmart.operators.components import with_component
from beatmart.operators.joins import with_group_totals
from beatmart.operators.proximity import AXES, ProximityPredicate, with_cartesian_coords
from beatmart.storage.scratch import (
    materialize,
    materialize_as_table,
    materialize_with_aggregates,
)


def _flag_core_points(
    points: DataFrame, proximity: ProximityPredicate, min_weight: int
) -> DataFrame:
    with_totals = with_group_totals(
        points,
        ["cell"],
        F.sum("weight").alias("cell_weight"),
        F.count("*").alias("cell_points"),
    )
    low_weight = with_totals.where(col("cell_weight") < min_weight).select(
        *POSITION_COLUMNS, *AXES
    )
    neighbourhood_weights = (
        proximity.join(low_weight, points.select(*AXES, "weight"))
        .groupBy(POSITION_COLUMNS)
        .agg(F.sum("other_weight").alias("around"))
    )
    return with_totals.join(neighbourhood_weights, POSITION_COLUMNS, "left").select(
        *points.columns,
        (coalesce("around", "cell_weight") >= min_weight).alias("is_core"),
        (col("cell_points") >= min_weight).alias("is_crowded"),
    )


def _split_into_subcells(points: DataFrame, side: float) -> DataFrame:
    """Return each cell's non-empty cubes of the given side length, with bounds and a sample point."""

    def grid_index(width: float) -> Column:
        return array(*(floor(col(axis) / width) for axis in AXES))

    bounds = [F.min(axis).alias(f"min_{axis}") for axis in AXES]
    bounds += [F.max(axis).alias(f"max_{axis}") for axis in AXES]
    return (
        points.groupBy(
            "cell", grid_index(2 * side).alias("parent"), grid_index(side).alias("part")
        )
        .agg(F.min(struct(*AXES)).alias("sample"), *bounds)
        .select("*", "sample.*")
        .drop("sample")
    )


def _link_dense_cells(points: DataFrame, proximity: ProximityPredicate) -> DataFrame:
    """Return edges between dense cells with neighbouring points, without comparing all points.

    A subcell pair is resolved if its samples are within the radius or its bounding boxes are too
    far apart. Unresolved pairs are subdivided at half the side length and checked again.
    """
    subcells = materialize(_split_into_subcells(points, proximity.cell_side))
    # A sample is within one radius of all points in its cell.
    is_ordered = col("cell") < col("other_cell")
    pairs = ProximityPredicate(3 * proximity.radius_m).join(
        subcells, subcells, condition=is_ordered
    )
    gaps = [
        greatest(
            col(f"min_{axis}") - col(f"other_max_{axis}"),
            col(f"other_min_{axis}") - col(f"max_{axis}"),
            lit(0.0),
        )
        for axis in AXES
    ]
    edge_cols, edges = ["cell", "other_cell"], None
    for depth in count(1):
        pairs = materialize_as_table(pairs.where(proximity.spans(gaps)))
        new_edges = pairs.where(proximity.holds()).select(edge_cols)
        edges = new_edges if edges is None else edges.union(new_edges)
        unresolved = pairs.join(new_edges, edge_cols, "left_anti").select(
            *edge_cols,
            col("part").alias("parent"),
            col("other_part").alias("other_parent"),
        )
        if unresolved.isEmpty():
            return edges
        subcells = materialize(
            _split_into_subcells(points, proximity.cell_side / 2**depth)
        )
        pairs = unresolved.join(subcells, ["cell", "parent"]).join(
            add_other_prefix(subcells), ["other_cell", "other_parent"]
        )


def density_clusters(
    positions: DataFrame, weight_col: str, radius_m: float, min_weight: int
) -> DataFrame:
    """Add ``point_role`` and ``cluster`` to distinct positions with positive integer weights.

    A position is ``core`` if the weight within the radius reaches ``min_weight``, ``border`` if it
    is within the radius of a core position, and ``noise`` otherwise. A cluster's id is its minimum
    core position, and a border position takes the lowest cluster id within its radius.
    """
    proximity = ProximityPredicate(radius_m)
    points = with_cartesian_coords(
        positions.select(*POSITION_COLUMNS, col(weight_col).alias("weight"))
    )
    points = materialize(points.withColumn("cell", proximity.cell()))
    points, stats = materialize_with_aggregates(
        _flag_core_points(points, proximity, min_weight), crowded=count_if("is_crowded")
    )
    core_points = points.where("is_core")
    dense_points = points.where("is_crowded")

    # A core point represents its whole cell, so its own position is not needed.
    border_position = (
        when(~col("is_core"), col(name)).alias(name) for name in POSITION_COLUMNS
    )
    core_neighbours = materialize(
        proximity.join(
            points.where(~col("is_crowded")), core_points.select(*AXES, "cell")
        )
        .select("is_core", "cell", "other_cell", *border_position)
        .distinct()
    )
    edges = core_neighbours.where("is_core").select("cell", "other_cell")
    if stats["crowded"]:
        edges = edges.union(_link_dense_cells(dense_points, proximity))

    cells = core_points.groupBy("cell").agg(
        F.min(struct(*POSITION_COLUMNS)).alias("lowest")
    )
    cells = materialize(with_component(cells, "cell", edges))
    cell_clusters = with_group_totals(
        cells, ["component"], F.min("lowest").alias("cluster")
    )
    cell_clusters = cell_clusters.select("cell", "cluster")
    border_clusters = (
        core_neighbours.where(~col("is_core"))
        .join(add_other_prefix(cell_clusters), "other_cell")
        .groupBy(POSITION_COLUMNS)
        .agg(F.min("other_cluster").alias("reached"))
    )
    is_core = col("is_core")
    role = (
        when(is_core, "core")
        .when(col("reached").isNotNull(), "border")
        .otherwise("noise")
    )
    return (
        points.join(cell_clusters, "cell", "left")
        .join(border_clusters, POSITION_COLUMNS, "left")
        .select(
            *POSITION_COLUMNS,
            col("weight").alias(weight_col),
            role.alias("point_role"),
            when(is_core, col("cluster")).otherwise(col("reached")).alias("cluster"),
        )
    )
