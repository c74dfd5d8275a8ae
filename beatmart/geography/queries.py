"""Query entry points that run the geospatial analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatmart.geography import (
    change_groups,
    geojson,
    near_repeats,
    neighbours,
    outlines,
    positions,
    shapes,
    zones,
)
from beatmart.plans.models import Models
from beatmart.plans.staging import type_searches
from beatmart.reports.areas import area_metrics, area_rates, area_searches
from beatmart.reports.territory import force_area_counts, with_home_force
from beatmart.session import run_concurrently
from beatmart.sources.tables import DataFolder
from beatmart.storage.scratch import materialize, scratch_folder


def area_geometry_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, perimeter and centroid of each boundary feature."""
    return shapes.area_geometry_measures(DataFolder(spark, data_dir)["lsoa_raw"])


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify boundary rings for lightweight maps, keeping shared borders exactly aligned."""
    return shapes.simplify_boundaries(DataFolder(spark, data_dir)["lsoa_raw"])


def export_area_geojson(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export areas and their search rates as GeoJSON, and summarize the Features written."""
    models = Models.from_folder(spark, data_dir)
    target = target or scratch_folder(spark, "geojson")
    metrics = area_metrics(models)
    geojson.write_features(geojson.build_multipolygons(models.areas), metrics, target)
    return geojson.describe_features(spark, target)


def area_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent areas with the length of their shared border."""
    return neighbours.area_adjacency(Models.from_folder(spark, data_dir).areas)


def force_territory_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve the areas where each force has the most searches into a territory outline."""
    models = Models.from_folder(spark, data_dir)
    home_forces = (
        with_home_force(force_area_counts(models))
        .select("lsoa_code", "home_force")
        .distinct()
    )
    territories = home_forces.toDF("lsoa_code", "force_name")
    return outlines.dissolve(territories, models.raw["lsoa_raw"], "force_name")


def local_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusually high or low the search counts of each area and its neighbours are."""
    models = Models.from_folder(spark, data_dir)
    counts = area_searches(models)
    return neighbours.local_hotspot_scores(
        counts, neighbours.area_adjacency(models.areas)
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent areas with high search counts into regions."""
    models = Models.from_folder(spark, data_dir)
    counts = area_searches(models)
    return neighbours.hotspot_regions(counts, neighbours.area_adjacency(models.areas))


def smoothed_area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each area's search rate over its neighbours."""
    models = Models.from_folder(spark, data_dir)
    rates = area_rates(models)
    return neighbours.smoothed_area_rates(
        rates, neighbours.area_adjacency(models.areas)
    )


def lookup_change_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group old and new census areas into the smallest zones comparable across both censuses."""
    return change_groups.lookup_change_groups(
        DataFolder(spark, data_dir)["lsoa_lookup"]
    )


def reporting_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge similar adjacent areas until each ethnic band has enough residents to report a rate."""
    return zones.reporting_zones(Models.from_folder(spark, data_dir))


def heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and arrests per web map tile at six zoom levels."""
    return positions.heatmap_tiles(Models.from_folder(spark, data_dir).searches)


def nearest_area_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest area within 500 m of each search position that is outside all areas."""
    models = Models.from_folder(spark, data_dir)
    counts = positions.position_counts(models.searches)
    inputs = run_concurrently(spark, lambda: materialize(counts), lambda: models.areas)
    return positions.nearest_area_for_unmatched(*inputs)


def search_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster searches by spatial density, regardless of area boundaries."""
    return positions.search_density_clusters(
        Models.from_folder(spark, data_dir).searches
    )


def near_repeat_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a search follows another within 200 m and a week, by force and month."""
    searches = type_searches(DataFolder(spark, data_dir)["searches_raw"])
    return near_repeats.near_repeat_searches(searches)
