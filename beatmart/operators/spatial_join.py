"""Point-in-polygon and point-to-polygon distance joins.

Each join is a single equi-join on a grid cell, which broadcasts a small index and shuffles a large
one. Rings whose bounding box contains a point are then exploded into the edges at that point's
latitude, and an aggregation over those edges determines the match. Everything runs as generated JVM
code and treats longitude and latitude as planar coordinates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    cos,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    radians,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from beatmart.functions.evaluation import let
from beatmart.functions.geometry import (
    BBOX_COLUMNS,
    METRES_PER_DEGREE,
    POSITION_COLUMNS,
    Point,
    bounding_box,
    distance_to_edge_m,
    point_from_columns,
    cross_product,
)
from beatmart.operators.box_join import (
    MAX_CELLS_PER_BOX,
    box_level,
    join_points_to_boxes,
)
from beatmart.operators.joins import fits_broadcast_threshold, materialize_with_stats

RingRule = Literal["any_ring", "even_odd"]
RING_KEY = ["shape_id", "ring_index"]
_MIN_EDGES_PER_RUN = 32
_MIN_SHARE = 0.03


def _split_into_edge_runs(lats: Column) -> Column:
    """Split a ring's n edges into runs of about sqrt(n), each with its latitude range.

    Edge k goes from vertex k - 1 to vertex k. Only runs that cover a point's latitude need to be
    checked, which keeps rings with many vertices cheap.
    """
    num_edges = size(lats) - 1
    run_length = greatest(sqrt(num_edges).cast("int"), lit(_MIN_EDGES_PER_RUN))

    def build_run(first_edge: Column) -> Column:
        run_lats = F.slice(lats, first_edge, run_length + 1)
        return struct(
            first_edge.alias("first_edge"),
            least(first_edge + run_length - 1, num_edges).alias("last_edge"),
            array_min(run_lats).alias("south"),
            array_max(run_lats).alias("north"),
        )

    return when(
        num_edges > 0, transform(sequence(lit(1), num_edges, run_length), build_run)
    )


def _vertex(index: Column) -> Point:
    return {"lon": col("lons")[index], "lat": col("lats")[index]}


def _edge_endpoints() -> tuple[Point, Point]:
    return _vertex(col("edge") - 1), _vertex(col("edge"))


@dataclass(frozen=True)
class ShapeIndex:
    """A spatial index for joining points to polygons.

    ``rings`` has one row per ring: its shape's attributes and ``ring_count``, the ``RING_KEY``, the
    vertices as ``lons`` and ``lats``, its ``runs``, its ``BBOX_COLUMNS`` and its grid ``level``.
    """

    rings: DataFrame
    levels: Sequence[int]
    is_small: bool

    @classmethod
    def build(cls, polygons: DataFrame) -> "ShapeIndex":
        """Build an index from a DataFrame with a ``rings`` array column."""
        ring = col("ring")
        return cls._of_boxed_rings(
            polygons.withColumn("shape_id", monotonically_increasing_id())
            .withColumn("ring_count", size("rings"))
            .select("*", posexplode("rings").alias("ring_index", "ring"))
            .withColumns(
                {"lons": ring["lon"], "lats": ring["lat"], **bounding_box(ring)}
            )
            .drop("rings", "ring")
            .withColumn("runs", let(col("lats"), _split_into_edge_runs))
        )

    @classmethod
    def _of_boxed_rings(cls, rings_with_bbox: DataFrame) -> "ShapeIndex":
        # Materialize to keep the generated ids stable. Levels are logarithmic, so there are few.
        materialized = materialize_with_stats(
            rings_with_bbox.withColumn("level", box_level()),
            levels=collect_set("level"),
            finest=percentile_approx("level", _MIN_SHARE, 1000),
        )
        # Every point probes every level, so a few tiny rings do not get levels of their own.
        min_level = materialized.aggregates["finest"]
        return cls(
            materialized.frame.withColumn("level", greatest("level", lit(min_level))),
            [
                level
                for level in materialized.aggregates["levels"]
                if level >= min_level
            ],
            fits_broadcast_threshold(
                rings_with_bbox.sparkSession, materialized.size * MAX_CELLS_PER_BOX
            ),
        )

    def where(self, condition: Column) -> "ShapeIndex":
        """Filter the index by a condition on the shapes' attributes."""
        return replace(self, rings=self.rings.where(condition))

    def edges(self, *columns: str, **ring_exprs: Column) -> DataFrame:
        """Return one row per edge: ``tail``, ``head`` and the given ring columns and expressions."""
        tail, head = (
            struct(*(vertex[c].alias(c) for c in POSITION_COLUMNS))
            for vertex in _edge_endpoints()
        )
        edges = _explode_run_edges(self.rings.withColumns(ring_exprs), lit(True))
        return edges.select(
            *columns, *ring_exprs, tail.alias("tail"), head.alias("head")
        )

    def rings_at(
        self, points: DataFrame, columns: Sequence[str] = (), same: Sequence[str] = ()
    ) -> DataFrame:
        """Join distinct points to the rings covering them, flagging boundary points as ``on_edge``.

        The result has the points' columns, the ``RING_KEY`` and the shapes' ``columns``. ``same``
        lists additional equi-join keys. Containment uses ray casting: a point is inside a ring if
        an eastward ray crosses the ring an odd number of times.
        """
        point, (tail, head) = point_from_columns(), _edge_endpoints()
        lon, lat = point["lon"], point["lat"]
        # With the point as origin, reversing an edge only flips the sign of the cross product.
        # Adjacent polygons therefore classify a point consistently, however close to their border.
        orientation = cross_product(point, tail, head)
        head_is_above = head["lat"] > lat
        crosses = ((tail["lat"] > lat) != head_is_above) & (
            (orientation > 0) == head_is_above
        )
        touches = (orientation == 0) & ((tail["lon"] - lon) * (head["lon"] - lon) <= 0)
        group_keys = list(dict.fromkeys([*points.columns, *RING_KEY, *columns]))
        return (
            self._edges_level_with(points, columns, same)
            .where((tail["lat"] - lat) * (head["lat"] - lat) <= 0)
            .where(crosses | touches)
            .select(*group_keys, touches.alias("on_edge"))
            # Partition by point so downstream per-point aggregations need no further shuffle.
            .repartition(*points.columns)
            .groupBy(group_keys)
            .agg(count("*").alias("_crossings"), bool_or("on_edge").alias("on_edge"))
            .where(col("on_edge") | (col("_crossings") % 2 == 1))
            .drop("_crossings")
        )

    def locate(
        self,
        points: DataFrame,
        columns: Sequence[str],
        ring_rule: RingRule = "any_ring",
    ) -> DataFrame:
        """Join distinct points (``lon``, ``lat``) to the ``columns`` of each containing shape.

        With ``any_ring``, a shape contains points strictly inside any of its rings, so holes count
        as filled. With ``even_odd``, it contains points inside an odd number of its rings and on
        the boundary of none.
        """
        on_edge = col("on_edge")
        rules = {
            "any_ring": bool_or(~on_edge),
            "even_odd": ~bool_or(on_edge) & (count("*") % 2 == 1),
        }
        return (
            self.rings_at(points, columns)
            .groupBy(*points.columns, "shape_id", *columns)
            .agg(rules[ring_rule].alias("_holds"))
            .where("_holds")
            .select(*points.columns, *columns)
        )

    def near(
        self, points: DataFrame, columns: Sequence[str], radius_m: float
    ) -> DataFrame:
        """Compute ``distance_m`` from distinct points to the nearest edge, grouped by ``columns``.

        Shapes farther than ``radius_m`` are excluded. Longitudes are scaled by the cosine of the
        point's latitude.
        """
        lat_margin = 1.0001 * radius_m / METRES_PER_DEGREE
        max_abs_lat = greatest(F.abs("min_lat"), F.abs("max_lat")) + lat_margin
        lon_margin = lat_margin / cos(least(radians(max_abs_lat), lit(math.pi / 2)))
        offsets = (-lon_margin, -lat_margin, lon_margin, lat_margin)
        buffered = self.rings.withColumns(
            {name: col(name) + offset for name, offset in zip(BBOX_COLUMNS, offsets)}
        )

        scaled = points.withColumn("_lon_scale", cos(radians("lat")))
        edges = self._of_boxed_rings(buffered)._edges_level_with(
            scaled, columns, margin=lat_margin
        )
        distance = distance_to_edge_m(
            point_from_columns(), *_edge_endpoints(), col("_lon_scale")
        )
        nearest = edges.groupBy(*points.columns, *columns).agg(
            F.min(distance).alias("distance_m")
        )
        return nearest.where(col("distance_m") <= radius_m)

    def enclosing_rings(self, columns: Sequence[str] = ()) -> DataFrame:
        """Pair each ring (``inner_index``) with its shape's rings that enclose its first vertex."""
        first_coords = (value.alias(axis) for axis, value in _vertex(lit(0)).items())
        multi_ring = self.where(col("ring_count") > 1)
        first_vertices = multi_ring.rings.select(
            "shape_id", col("ring_index").alias("inner_index"), *first_coords
        )
        enclosing = multi_ring.rings_at(
            first_vertices, columns, same=["shape_id"]
        ).where(~col("on_edge"))
        return enclosing.select(*RING_KEY, "inner_index", *columns)

    def _edges_level_with(
        self,
        points: DataFrame,
        columns: Sequence[str],
        same: Sequence[str] = (),
        margin: float = 0,
    ) -> DataFrame:
        """Pair each point with every ``edge`` of the runs within ``margin`` of its latitude."""
        rings = self.rings.select(
            *RING_KEY, *columns, *BBOX_COLUMNS, "level", "lons", "lats", "runs"
        )
        pairs = join_points_to_boxes(points, rings, self.levels, self.is_small, same)
        in_lat_range = col("lat").between(col("south") - margin, col("north") + margin)
        return _explode_run_edges(pairs, in_lat_range)


def _explode_run_edges(rings: DataFrame, run_filter: Column) -> DataFrame:
    runs = rings.select("*", inline("runs")).where(run_filter)
    return runs.withColumn("edge", explode(sequence("first_edge", "last_edge")))
