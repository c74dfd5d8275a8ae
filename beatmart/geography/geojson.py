"""GeoJSON export of area boundaries.

The boundary table stores each ring as a separate polygon, so lakes and enclaves would render as
filled on a map. The export detects which rings are holes and assigns them to their exterior rings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    min_by,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zip_with,
)

from beatmart.functions.evaluation import let
from beatmart.functions.geometry import signed_area
from beatmart.operators.joins import broadcast_if_small, hint_sort_merge_join
from beatmart.operators.spatial_join import RING_KEY, ShapeIndex
from beatmart.plans.placement import filter_coded_areas
from beatmart.storage.scratch import materialize

PROPERTIES = ("lsoa_code", "lsoa_name", "searches", "rate", "imd_decile")
_FEATURE_SCHEMA = (
    "properties struct<lsoa_code: string, lsoa_name: string, searches: long, rate: double, "
    "imd_decile: long>, geometry struct<coordinates: array<array<array<array<double>>>>>"
)


def _ring_area() -> Column:
    """Return the signed area of a ring in ``ShapeIndex.rings``."""
    return let(
        arrays_zip(col("lons").alias("lon"), col("lats").alias("lat")), signed_area
    )


def _find_enclosing_rings(index: ShapeIndex) -> DataFrame:
    """Map each hole (odd nesting depth) to its smallest enclosing exterior ring, as ``outline``."""
    containment = materialize(index.enclosing_rings())
    inner_key = ["shape_id", "inner_index"]
    holes = (
        containment.groupBy(inner_key)
        .count()
        .where(col("count") % 2 == 1)
        .select(inner_key)
    )
    abs_area = F.abs(_ring_area()).alias("surface")
    ring_areas = index.rings.where(col("ring_count") > 1).select(*RING_KEY, abs_area)
    return (
        containment.join(holes, inner_key, "left_semi")
        .join(holes.toDF(*RING_KEY), RING_KEY, "left_anti")
        .join(ring_areas, RING_KEY)
        .groupBy(inner_key)
        .agg(F.min(struct("surface", "ring_index"))["ring_index"])
        .toDF(*RING_KEY, "outline")
    )


def _collect_ordered(value_col: str, *order_by: Column | str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``."""
    collected = collect_list(struct(*order_by, col(value_col).alias("value")))
    return sort_array(collected)["value"]


def build_multipolygons(areas: ShapeIndex) -> DataFrame:
    """Build GeoJSON ``coordinates`` for each ``lsoa_code`` from its shape with the lowest ``fid``.

    Exterior rings are wound anticlockwise and holes clockwise, as required by RFC 7946.
    """
    index = filter_coded_areas(areas)
    is_hole = col("outline").isNotNull()
    selected_shapes = index.rings.groupBy("lsoa_code").agg(
        min_by("shape_id", "fid").alias("shape_id")
    )
    coords = zip_with("lons", "lats", lambda lon, lat: array(lon, lat))
    oriented_ring = when((_ring_area() > 0) == is_hole, reverse(coords)).otherwise(
        coords
    )
    return (
        index.rings.join(hint_sort_merge_join(selected_shapes), "shape_id", "left_semi")
        .join(broadcast_if_small(_find_enclosing_rings(index)), RING_KEY, "left")
        .withColumn("ring", oriented_ring)
        .groupBy(
            "shape_id", "lsoa_code", coalesce("outline", "ring_index").alias("number")
        )
        .agg(_collect_ordered("ring", is_hole, "ring_index").alias("polygon"))
        .groupBy("shape_id", "lsoa_code")
        .agg(_collect_ordered("polygon", "number").alias("coordinates"))
        .drop("shape_id")
    )


def write_features(shapes: DataFrame, metrics: DataFrame, output_path: str) -> None:
    """Overwrite the output directory with newline-delimited GeoJSON, one Feature per area."""
    feature = struct(
        lit("Feature").alias("type"),
        struct(*PROPERTIES).alias("properties"),
        struct(lit("MultiPolygon").alias("type"), "coordinates").alias("geometry"),
    )
    features = shapes.join(metrics, "lsoa_code")
    json_lines = features.select(to_json(feature, {"ignoreNullFields": "false"}))
    json_lines.write.mode("overwrite").text(output_path)


def describe_features(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and return each Feature's properties and polygon, hole and vertex counts."""
    polygons = col("geometry.coordinates")
    rings = flatten(polygons)
    features = spark.read.schema(_FEATURE_SCHEMA).json(path, mode="FAILFAST")
    return features.select(
        "properties.*",
        size(polygons).cast("long").alias("polygons"),
        (size(rings) - size(polygons)).cast("long").alias("holes"),
        size(flatten(rings)).cast("long").alias("vertex_count"),
    )
