"""Geometry expressions built on native Spark types.

A point is ``struct<lon, lat>`` in degrees. A ring is an array of points whose first and last points
are equal. A geometry is ``struct<kind, polygons>``, where each polygon is an array of rings. A
``POINT`` geometry is stored as a single ring with one vertex.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    asin,
    col,
    concat,
    cos,
    flatten,
    get,
    greatest,
    least,
    lit,
    radians,
    sin,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

# Either a struct column or a mapping from coordinate name to column.
Point = Column | Mapping[str, Column]

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0
POSITION_COLUMNS = ["lon", "lat"]
BBOX_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")


def point_from_columns(prefix: str = "") -> Point:
    """Build a point from ``POSITION_COLUMNS``, with an optional column name prefix."""
    return {axis: col(prefix + axis) for axis in POSITION_COLUMNS}


def make_point(lon: Column, lat: Column) -> Column:
    """Build a ``struct<lon, lat>`` point, or return null if either coordinate is null."""
    return when(
        lon.isNotNull() & lat.isNotNull(), struct(lon.alias("lon"), lat.alias("lat"))
    )


def make_geometry(geometry_type: Column, polygons: Column) -> Column:
    """Build a geometry struct with the given WKT geometry type."""
    return struct(geometry_type.alias("kind"), polygons.alias("polygons"))


def rings_of(geometry: Column) -> Column:
    """Return all rings in source order; empty for a point and null for a null geometry."""
    rings = flatten(geometry["polygons"])
    return when(geometry["kind"] == "POINT", array()).otherwise(rings)


def get_vertices(geometry: Column) -> Column:
    """Return all vertices in source order, including each ring's closing vertex."""
    return flatten(flatten(geometry["polygons"]))


def vertex_count(geometry: Column) -> Column:
    """Return the number of vertices, or null for a null geometry."""
    return array_size(get_vertices(geometry)).cast("long")


def bounding_box(points: Column) -> dict[str, Column]:
    """Return the bounding box of an array of points, keyed by ``BBOX_COLUMNS``."""
    lons, lats = points["lon"], points["lat"]
    bounds = array_min(lons), array_min(lats), array_max(lons), array_max(lats)
    return dict(zip(BBOX_COLUMNS, bounds))


def is_closed(ring: Column) -> Column:
    """Check whether the ring's first and last vertices are equal."""
    return get(ring, 0) == try_element_at(ring, lit(-1))


def close_ring(ring: Column) -> Column:
    """Append the first vertex unless the ring is already closed."""
    return when(is_closed(ring), ring).otherwise(concat(ring, F.slice(ring, 1, 1)))


def get_edges(ring: Column) -> Column:
    """Return the ring's edges as an array of ``struct<tail, head>`` (start and end vertices)."""
    edge_count = size(ring) - 1
    tails = F.slice(ring, 1, edge_count)
    heads = F.slice(ring, 2, edge_count)
    return arrays_zip(tails.alias("tail"), heads.alias("head"))


def cross_product(tail: Point, head: Point, point: Point) -> Column:
    """Return the 2D cross product, equal to twice the signed area of the three points' triangle.

    Positive if ``point`` is left of the line from tail to head, negative if right, 0 if collinear.
    """
    delta_lon = head["lon"] - tail["lon"]
    delta_lat = head["lat"] - tail["lat"]
    return delta_lon * (point["lat"] - tail["lat"]) - delta_lat * (
        point["lon"] - tail["lon"]
    )


def signed_area(ring: Column) -> Column:
    """Return the ring's signed area in square degrees, positive for anticlockwise winding."""
    return aggregate(
        get_edges(ring),
        lit(0.0),
        lambda area, edge: area
        + cross_product(ring[0], edge["tail"], edge["head"]) / 2,
    )


def haversine_distance_m(start: Point, end: Point) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    sin_half_dlat = sin(radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = sin(radians(end["lon"] - start["lon"]) / 2)
    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(least(half_chord, lit(1.0)))


def distance_to_edge_m(
    point: Point, tail: Point, head: Point, lon_scale: Column
) -> Column:
    """Return the planar point-to-edge distance in metres, scaling longitudes by ``lon_scale``."""
    x = (point["lon"] - tail["lon"]) * lon_scale
    y = point["lat"] - tail["lat"]
    dx = (head["lon"] - tail["lon"]) * lon_scale
    dy = head["lat"] - tail["lat"]
    projection = try_divide(x * dx + y * dy, dx * dx + dy * dy)
    edge_fraction = least(greatest(projection, lit(0.0)), lit(1.0))
    offset_x = x - edge_fraction * dx
    offset_y = y - edge_fraction * dy
    return METRES_PER_DEGREE * sqrt(offset_x * offset_x + offset_y * offset_y)
