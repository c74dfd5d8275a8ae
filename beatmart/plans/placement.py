"""Spatial joins between searches and census areas.

Searches are snapped to shared map points, so there are far fewer distinct ``location`` values
(*places*) than searches. Each one is parsed and tested against the boundaries once, and the result
is joined back to the searches using a 16-byte hash of the location string as the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    xxhash64,
)

from beatmart.functions.evaluation import let, evaluate_once
from beatmart.functions.geometry import POSITION_COLUMNS, rings_of
from beatmart.operators.joins import lookup, hint_sort_merge_join
from beatmart.operators.spatial_join import ShapeIndex
from beatmart.plans.staging import type_boundaries, unpack_location
from beatmart.storage.scratch import materialize

_LOCATION_HASH_COLUMNS = ["place_high", "place_low"]


def distinct_boundaries(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse boundary rows, recording each row's occurrence count in ``copies``."""
    return type_boundaries(raw.groupBy(raw.columns).agg(count("*").alias("copies")))


def polygon_rings(raw: DataFrame, keys: Sequence[str] = ("fid",)) -> DataFrame:
    """Return distinct parseable polygons with ``keys``, ``lsoa_code``, ``copies`` and ``rings``."""
    features = distinct_boundaries(raw.select(*keys, "lsoa21cd", "geometry_wkt"))
    rings = let(col("lsoa_polygon"), rings_of).alias("rings")
    parsed = features.select(*keys, "lsoa_code", "copies", evaluate_once(rings))
    return parsed.where(array_size("rings") > 0)


def index_areas(raw: DataFrame) -> ShapeIndex:
    """Build a spatial index of raw boundaries, with ``fid``, ``lsoa_code`` and ``copies``."""
    return ShapeIndex.build(polygon_rings(raw))


def filter_coded_areas(areas: ShapeIndex) -> ShapeIndex:
    """Filter the index to shapes with a non-null ``lsoa_code``."""
    return areas.where(col("lsoa_code").isNotNull())


def distinct_places(
    searches: DataFrame,
    *group_cols: str,
    fields: Sequence[str] = (),
    **conditions: Column
) -> DataFrame:
    """Materialize the distinct locations with their coordinates and other parsed ``fields``.

    The result has one row per location and combination of ``group_cols``, with the total count,
    ``searches``, and a count of the searches matching each of the ``conditions``.
    """
    locations = searches.groupBy("location", *group_cols).agg(
        count("*").alias("searches"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return materialize(
        unpack_location(locations).select(
            *locations.columns, *POSITION_COLUMNS, *fields
        )
    )


def distinct_positions(locations: DataFrame) -> DataFrame:
    """Return the distinct non-null coordinates.

    Locations that differ in formatting or street can share the same coordinates.
    """
    return locations.select(POSITION_COLUMNS).dropna().distinct()


def _hash_location(df: DataFrame) -> DataFrame:
    """Replace ``location`` with two independent 64-bit hashes, non-null even for null input."""
    hash_cols = {
        name: xxhash64(lit(seed), "location")
        for seed, name in enumerate(_LOCATION_HASH_COLUMNS)
    }
    return df.withColumns(hash_cols).drop("location")


def enrich_searches(
    searches: DataFrame, locations: DataFrame, matches: DataFrame
) -> DataFrame:
    """Join each search to its location fields and any spatial ``matches`` for its coordinates."""
    location_lookup = _hash_location(locations).join(
        hint_sort_merge_join(matches), POSITION_COLUMNS, "left"
    )
    return lookup(
        _hash_location(searches),
        location_lookup,
        _LOCATION_HASH_COLUMNS,
        "searches",
        null_matches=False,
    )


def join_to_areas(
    searches: DataFrame, locations: DataFrame, areas: ShapeIndex
) -> DataFrame:
    """Join each search to every coded area containing it, adding ``lsoa_code`` and ``copies``."""
    has_location = col("location").isNotNull()
    searches, locations = (
        _hash_location(df.where(has_location)) for df in (searches, locations)
    )
    matches = filter_coded_areas(areas).locate(locations, ["lsoa_code", "copies"])
    return lookup(
        searches,
        matches,
        _LOCATION_HASH_COLUMNS,
        "searches",
        all_keys=locations,
        null_matches=False,
    )


def explode_boundary_copies(located: DataFrame) -> DataFrame:
    """Repeat each located search ``copies`` times, once per occurrence of its boundary row."""
    explode_expr = explode_outer(array_repeat(lit(True), col("copies").cast("int")))
    return located.withColumn("copies", explode_expr).drop("copies")


def locate_searches(
    searches: DataFrame, locations: DataFrame, areas: ShapeIndex
) -> DataFrame:
    """Left join each search to every boundary row containing it. Unmatched searches appear once."""
    matches = areas.locate(
        distinct_positions(locations), ["fid", "lsoa_code", "copies"]
    )
    located = explode_boundary_copies(enrich_searches(searches, locations, matches))
    return located.select(
        "force_name", "search_date", *POSITION_COLUMNS, "fid", "lsoa_code"
    )


def assign_single_area(
    searches: DataFrame, locations: DataFrame, areas: ShapeIndex
) -> DataFrame:
    """Assign each search at most one area, respecting polygon holes such as lakes and enclaves.

    If areas still overlap, the lowest code is chosen and ``area_count`` has the number of matches.
    """
    assignments = (
        filter_coded_areas(areas)
        .locate(distinct_positions(locations), ["lsoa_code"], ring_rule="even_odd")
        .distinct()
        .groupBy(POSITION_COLUMNS)
        .agg(F.min("lsoa_code").alias("lsoa_code"), count("*").alias("area_count"))
    )
    located = enrich_searches(searches, locations, assignments).fillna(0, "area_count")
    return located.select(
        "force_name", "search_date", *POSITION_COLUMNS, "lsoa_code", "area_count"
    )
