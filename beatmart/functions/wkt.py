"""Well-known text (WKT) parsing and serialization for points, polygons and multipolygons."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from beatmart.functions.casts import DECIMAL_PATTERN
from beatmart.functions.evaluation import let
from beatmart.functions.geometry import bounding_box, is_closed, make_geometry


def _list_pattern(item: str) -> str:
    # Possessive quantifiers prevent stack overflows in Java's regex engine on long rings.
    return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"


_GEOMETRY_TYPES = ("POLYGON", "MULTIPOLYGON", "POINT")
_COORDINATE_PAIR_PATTERN = rf"{DECIMAL_PATTERN}\s++{DECIMAL_PATTERN}"
_POLYGON_PATTERN = _list_pattern(_list_pattern(_COORDINATE_PAIR_PATTERN))
WKT_PATTERN = (
    rf"^\s*+(?:(?i:POINT)\s*+\(\s*+{_COORDINATE_PAIR_PATTERN}\s*+\)"
    rf"|(?i:POLYGON)\s*+{_POLYGON_PATTERN}"
    rf"|(?i:MULTIPOLYGON)\s*+{_list_pattern(_POLYGON_PATTERN)})\s*+$"
)
POLYGON_SEPARATOR_PATTERN = r"\)\s*+\)\s*+,"
RING_PATTERN = r"\(\s*+([^()]*[\d.])"


def _parse_ring(text: Column) -> Column:
    def to_points(coords: Column) -> Column:
        lon_indices = sequence(lit(0), size(coords) - 2, lit(2))
        return transform(
            lon_indices,
            lambda i: struct(coords[i].alias("lon"), coords[i + 1].alias("lat")),
        )

    return let(split(text, r"[\s,]+").cast("array<double>"), to_points)


def _parse_polygon(text: Column) -> Column:
    rings = regexp_extract_all(text, lit(RING_PATTERN), 1)
    return transform(rings, _parse_ring)


def _is_valid_ring(ring: Column) -> Column:
    max_abs_coord = greatest(*map(F.abs, bounding_box(ring).values()))
    return is_closed(ring) & (max_abs_coord < float("inf"))


def from_wkt(text: Column) -> Column:
    """Parse WKT into a geometry. Returns null for malformed WKT, unclosed rings or unsupported types."""
    geometry_type = coalesce(
        *(when(text.rlike(rf"^\s*+(?i:{name})"), name) for name in _GEOMETRY_TYPES)
    )

    def build_if_valid(polygons: Column) -> Column:
        return when(
            forall(flatten(polygons), _is_valid_ring),
            make_geometry(geometry_type, polygons),
        )

    parsed = transform(split(text, POLYGON_SEPARATOR_PATTERN), _parse_polygon)
    return when(text.rlike(WKT_PATTERN), let(parsed, build_if_valid))


def _format_list(items: Column, format_item: Callable[[Column], Column]) -> Column:
    return concat(lit("("), array_join(transform(items, format_item), ", "), lit(")"))


def _format_ring(ring: Column) -> Column:
    return _format_list(ring, lambda point: concat_ws(" ", point["lon"], point["lat"]))


def _format_polygon(polygon: Column) -> Column:
    return _format_list(polygon, _format_ring)


def to_wkt(geometry: Column) -> Column:
    """Serialize a geometry to WKT. Coordinates round-trip exactly."""
    geometry_type = geometry["kind"]
    polygons = geometry["polygons"]
    body = (
        when(geometry_type == "POINT", _format_ring(polygons[0][0]))
        .when(geometry_type == "POLYGON", _format_polygon(polygons[0]))
        .otherwise(_format_list(polygons, _format_polygon))
    )
    return concat(geometry_type, lit(" "), body)


def ring_to_wkt(ring: Column) -> Column:
    """Serialize a single ring as a WKT polygon."""
    return concat(lit("POLYGON ("), _format_ring(ring), lit(")"))
