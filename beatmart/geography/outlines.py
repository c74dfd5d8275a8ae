"""Dissolve groups of areas into their outlines.

Adjacent areas share border vertices, so internal border segments occur twice. Counting segments
therefore dissolves the areas without evaluating a spatial predicate. Only the outline itself,
which is a single value in the output, is ever collected in one task.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
)

from beatmart.functions.geometry import (
    POSITION_COLUMNS,
    get_edges,
    haversine_distance_m,
    point_from_columns,
)
from beatmart.operators.ranking import first_per_key
from beatmart.plans.placement import polygon_rings
from beatmart.session import ship_module_by_value
from beatmart.storage.scratch import materialize

ship_module_by_value(__name__)

_ENDPOINT_COLUMNS = ["start_lon", "start_lat", "end_lon", "end_lat"]


def _trace_rings(segments: Iterable[list[float]]) -> Iterator[list[tuple]]:
    """Yield closed rings, using each segment exactly once. Every vertex must have even degree."""
    neighbours = defaultdict(set)
    for segment in segments:
        start = tuple(segment[:2])
        end = tuple(segment[2:])
        neighbours[start].add(end)
        neighbours[end].add(start)
    for start_vertex in sorted(neighbours):
        path = [start_vertex]
        index_by_vertex = {start_vertex: 0}
        while neighbours[path[-1]]:
            vertex = path[-1]
            next_vertex = min(neighbours[path[-1]])
            neighbours[vertex].remove(next_vertex)
            neighbours[next_vertex].remove(vertex)
            if next_vertex in index_by_vertex:
                yield [*path[index_by_vertex[next_vertex] :], next_vertex]
                while path[-1] != next_vertex:
                    del index_by_vertex[path.pop()]
            else:
                index_by_vertex[next_vertex] = len(path)
                path.append(next_vertex)


def _outlines_to_wkt(outlines: pa.Array) -> pa.Array:
    def format_polygon(ring: list[tuple]) -> str:
        return "(({}))".format(", ".join(f"{lon!r} {lat!r}" for lon, lat in ring))

    polygons = (
        ", ".join(map(format_polygon, _trace_rings(segments.as_py())))
        for segments in outlines
    )
    return pa.array([f"MULTIPOLYGON ({text})" for text in polygons], pa.string())


def dissolve(groups: DataFrame, raw_boundaries: DataFrame, group_col: str) -> DataFrame:
    """Return each group's area count and its outline's segment count, length in metres and WKT.

    ``groups`` must contain ``group_col`` and distinct ``lsoa_code`` values. Each area uses its
    parseable polygon with the lowest feature ID. Holes and islands are kept as separate polygons.
    """
    groups = materialize(groups)
    shapes = first_per_key(polygon_rings(raw_boundaries), ["lsoa_code"], "fid")
    rings = shapes.join(groups, "lsoa_code").select(
        group_col, explode("rings").alias("ring")
    )
    edges = rings.select(group_col, inline(get_edges(col("ring"))))
    edges = edges.where(col("tail") != col("head"))
    coords = (
        func("tail", "head")[axis]
        for func in (least, greatest)
        for axis in POSITION_COLUMNS
    )
    segments = edges.groupBy(
        group_col,
        *(coord.alias(name) for coord, name in zip(coords, _ENDPOINT_COLUMNS)),
    ).count()
    outlines = (
        segments.where(col("count") % 2 == 1)
        .groupBy(group_col)
        .agg(
            count("*").alias("outline_segments"),
            F.sum(
                haversine_distance_m(
                    point_from_columns("start_"), point_from_columns("end_")
                )
            ).alias("outline_m"),
            collect_list(array(*_ENDPOINT_COLUMNS)).alias("outline_wkt"),
        )
        .withColumn("outline_wkt", arrow_udf(_outlines_to_wkt, "string")("outline_wkt"))
    )
    area_counts = groups.groupBy(group_col).agg(count("*").alias("areas"))
    return area_counts.join(outlines, group_col, "left").fillna(
        0, ["outline_segments", "outline_m"]
    )
