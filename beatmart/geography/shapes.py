"""Measurement, simplification and overlay of area boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    cos,
    explode,
    flatten,
    hypot,
    inline,
    lit,
    posexplode,
    radians,
    size,
    when,
)

from beatmart.functions.evaluation import let, evaluate_once
from beatmart.functions.geometry import (
    METRES_PER_DEGREE,
    get_edges,
    rings_of,
    cross_product,
)
from beatmart.functions.wkt import ring_to_wkt
from beatmart.operators.overlay import overlay_shares
from beatmart.operators.simplify import simplify_rings
from beatmart.plans.placement import polygon_rings
from beatmart.sources.boundary_pages import (
    BoundaryRelease,
    attribute_map,
    feature_geometry,
)

_KM_PER_DEGREE = METRES_PER_DEGREE / 1000


def area_geometry_measures(raw: DataFrame) -> DataFrame:
    """Compute each feature's area, perimeter and centroid, projected about its middle latitude.

    Sums signed triangle areas from the first vertex (shoelace formula), so holes are subtracted.
    """
    lats = flatten("rings")["lat"]
    edges = (
        polygon_rings(raw)
        .select(
            "fid",
            "lsoa_code",
            col("rings")[0][0].alias("origin"),
            cos(radians((array_min(lats) + array_max(lats)) / 2)).alias("lon_scale"),
            "rings",
        )
        .withColumn("rings", explode("rings"))
        .select("*", inline(get_edges(col("rings"))))
    )
    origin = col("origin")
    tail = col("tail")
    head = col("head")
    scale = col("lon_scale")
    triangle_area = cross_product(origin, tail, head) / 2
    # Ignore the floating-point residue left when the signed areas cancel out.
    area = when(
        F.abs(F.sum(triangle_area)) > 1e-10 * F.sum(F.abs(triangle_area)),
        F.sum(triangle_area),
    )
    edge_length = hypot((head["lon"] - tail["lon"]) * scale, head["lat"] - tail["lat"])
    centroid = (
        F.max(origin[axis])
        + F.sum(
            triangle_area
            * ((tail[axis] - origin[axis]) + (head[axis] - origin[axis]))
            / 3
        )
        / area
        for axis in ("lon", "lat")
    )
    return edges.groupBy("fid", "lsoa_code").agg(
        coalesce(F.abs(area * F.max(scale)) * _KM_PER_DEGREE**2, lit(0.0)).alias(
            "area_km2"
        ),
        (F.sum(edge_length) * _KM_PER_DEGREE).alias("perimeter_km"),
        *(
            value.alias(name)
            for value, name in zip(centroid, ("centre_lon", "centre_lat"))
        ),
    )


def simplify_boundaries(raw: DataFrame, tolerance: float = 0.0002) -> DataFrame:
    """Simplify each ring to a tolerance in degrees without creating gaps between neighbours."""
    rings = polygon_rings(raw).select(
        "fid", posexplode("rings").alias("ring_index", "ring")
    )
    vertex_count = size("ring").cast("long")
    return simplify_rings(
        rings.withColumn("vertices_before", vertex_count), tolerance
    ).select(
        "fid",
        "ring_index",
        "vertices_before",
        vertex_count.alias("vertices_after"),
        ring_to_wkt(col("ring")).alias("ring_wkt"),
    )


def boundary_release_overlay(raw: DataFrame, release: BoundaryRelease) -> DataFrame:
    """Compute the share of each current area that overlaps each area of a new release."""
    has_code = col("code").isNotNull()
    current_areas = polygon_rings(raw, keys=[]).select(
        col("lsoa_code").alias("code"), "rings"
    )
    release_features = release.features.select(
        attribute_map(col("attributes"))["LSOA21CD"].alias("code"), "geometry"
    )
    rings = let(feature_geometry(col("geometry")), rings_of).alias("rings")
    release_areas = release_features.distinct().select("code", evaluate_once(rings))
    shares = overlay_shares(
        current_areas.where(has_code), release_areas.where(has_code)
    )
    return shares.toDF("current_code", "release_code", "share")
