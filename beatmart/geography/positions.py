"""Point-based analysis of search locations, independent of area boundaries."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    radians,
    sec,
    tan,
    when,
)

from beatmart.functions.geometry import POSITION_COLUMNS
from beatmart.operators.columns import select_non_null
from beatmart.operators.density import density_clusters
from beatmart.operators.joins import hint_sort_merge_join
from beatmart.operators.proximity import is_valid_position
from beatmart.operators.spatial_join import ShapeIndex
from beatmart.plans.placement import filter_coded_areas
from beatmart.plans.staging import is_arrest, unpack_location
from beatmart.storage.scratch import materialize

ZOOM_LEVELS = (6, 8, 10, 12, 14, 16)
_DISTANCE_TOLERANCE_M = 0.001
_COUNT_COLUMNS = ("searches", "arrests")


def _location_counts(searches: DataFrame) -> DataFrame:
    counts = searches.groupBy("location").agg(
        count("*").alias("searches"), count_if(is_arrest()).alias("arrests")
    )
    return select_non_null(unpack_location(counts), POSITION_COLUMNS, *_COUNT_COLUMNS)


def position_counts(searches: DataFrame) -> DataFrame:
    """Count ``searches`` for each distinct (``lon``, ``lat``) pair."""
    return (
        _location_counts(searches)
        .groupBy(POSITION_COLUMNS)
        .agg(F.sum("searches").alias("searches"))
    )


def heatmap_tiles(searches: DataFrame, zooms: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Count searches and arrests per Web Mercator tile, rolling up from the highest zoom level."""
    lon = col("lon")
    lat = col("lat")
    max_zoom = max(zooms)
    mercator_y = log(tan(radians(lat)) + sec(radians(lat)))
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    tiles = (
        _location_counts(searches)
        .where((lon >= -180) & (lon < 180) & lat.between(-85, 85))
        .groupBy(
            floor(2**max_zoom * (lon + 180) / 360).alias("tile_x"),
            floor(2**max_zoom * (1 - mercator_y / math.pi) / 2).alias("tile_y"),
        )
        .agg(*sum_exprs)
    )
    scale_factor = F.pow(lit(2), max_zoom - col("zoom"))
    parent_coords = (
        floor(col(axis) / scale_factor).alias(axis) for axis in ("tile_x", "tile_y")
    )
    tiles_by_zoom = tiles.withColumn("zoom", explode(lit(list(zooms))))
    return tiles_by_zoom.groupBy("zoom", *parent_coords).agg(*sum_exprs)


def nearest_area_for_unmatched(
    positions: DataFrame, areas: ShapeIndex, max_distance_m: float = 500
) -> DataFrame:
    """Find the nearest area within ``max_distance_m`` of each position not contained in any area.

    Location snapping puts some searches offshore or exactly on a boundary. Ties within one
    millimetre are broken by lowest area code. ``positions`` should already be materialized.
    """
    areas = filter_coded_areas(areas)
    matched = areas.locate(positions.select(POSITION_COLUMNS), [])
    unmatched = materialize(
        positions.join(hint_sort_merge_join(matched), POSITION_COLUMNS, "left_anti")
    )
    distance = col("distance_m")
    min_distance = col("least")
    nearest = (
        areas.near(unmatched, ["lsoa_code"], max_distance_m + _DISTANCE_TOLERANCE_M)
        .withColumn("least", F.min(distance).over(Window.partitionBy(POSITION_COLUMNS)))
        .where(
            (min_distance <= max_distance_m)
            & (distance <= min_distance + _DISTANCE_TOLERANCE_M)
        )
        .groupBy(POSITION_COLUMNS)
        .agg(
            F.min("lsoa_code").alias("lsoa_code"),
            F.min(
                when(min_distance < _DISTANCE_TOLERANCE_M, 0.0).otherwise(min_distance)
            ).alias("distance_m"),
        )
    )
    return unmatched.join(nearest, POSITION_COLUMNS, "left")


def search_density_clusters(
    searches: DataFrame, radius_m: float = 200, min_searches: int = 100
) -> DataFrame:
    """Assign each position a role and cluster. Core points need ``min_searches`` within ``radius_m``."""
    positions = position_counts(searches).where(is_valid_position())
    return density_clusters(positions, "searches", radius_m, min_searches).select(
        *POSITION_COLUMNS,
        "searches",
        "point_role",
        col("cluster.lon").alias("cluster_lon"),
        col("cluster.lat").alias("cluster_lat"),
    )
