"""Merge small areas into zones large enough to report rates by ethnicity.

Rates for small populations are unstable and can identify individuals. Each area starts as its own
zone. In each iteration, every undersized zone merges with its lowest-cost neighbour, so the number
of undersized zones at least halves.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, sqrt, struct, zeroifnull

from beatmart.functions.geometry import POSITION_COLUMNS, haversine_distance_m
from beatmart.functions.rates import ratio
from beatmart.geography.neighbours import AREA_PAIR_COLUMNS, area_adjacency
from beatmart.operators.columns import add_other_prefix
from beatmart.operators.components import (
    symmetrize_edges,
    connected_components,
    map_nodes_to_components,
)
from beatmart.operators.joins import join_aggregates, with_group_totals
from beatmart.plans.models import Models
from beatmart.plans.placement import filter_coded_areas
from beatmart.reports.areas import lowest_deciles
from beatmart.reports.ethnicity import BAND_POPULATION_COLUMNS, residents_by_band
from beatmart.session import run_concurrently
from beatmart.storage.scratch import materialize, materialize_as_table

# Keeps the merge cost above zero, so shape and size still rank zones with identical demographics.
_MIN_DIFFERENCE = 0.1


def _build_area_features(models: Models) -> DataFrame:
    """Return each area's residents per band, decile and bounding box centre (``lon``, ``lat``)."""
    centre = [
        ((F.min(f"min_{axis}") + F.max(f"max_{axis}")) / 2).alias(axis)
        for axis in POSITION_COLUMNS
    ]
    return join_aggregates(
        "lsoa_code",
        models.area_codes(),
        residents_by_band(models),
        lowest_deciles(models.stg_imd()),
        filter_coded_areas(models.areas).rings.groupBy("lsoa_code").agg(*centre),
    ).fillna(0, BAND_POPULATION_COLUMNS)


def _zone_feature_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll area features up to zone level."""
    return [
        count("*").alias("zone_areas"),
        sum(F.sum(name) for name in BAND_POPULATION_COLUMNS).alias("population"),
        *(F.sum(name).alias(name) for name in BAND_POPULATION_COLUMNS),
        avg("imd_decile").alias("mean_decile"),
    ]


def _merge_cost() -> Column:
    """Return a merge cost that favours nearby, similar, small zones with a long shared border."""

    def share_diff(name: str) -> Column:
        return F.abs(
            ratio(name, "population") - ratio(f"other_{name}", "other_population")
        )

    ethnic_mix_diff = sum(map(share_diff, BAND_POPULATION_COLUMNS)) / 2
    decile_diff = F.abs(col("mean_decile") - col("other_mean_decile")) / 9
    dissimilarity = (
        _MIN_DIFFERENCE + zeroifnull(ethnic_mix_diff) + zeroifnull(decile_diff)
    )
    shape_penalty = (haversine_distance_m(col("middle"), col("other_middle")) + 1) / (
        col("border_m") + 1
    )
    size_penalty = col("population") + col("other_population") + 1
    return sqrt(shape_penalty) * dissimilarity * size_penalty


def _find_cheapest_neighbours(
    areas: DataFrame, borders: DataFrame, needs_merge: Column
) -> DataFrame:
    """Pair each ``zone`` that needs merging with its lowest-cost neighbour, omitting islands."""
    centre = struct(*(avg(axis).alias(axis) for axis in POSITION_COLUMNS)).alias(
        "middle"
    )
    zones = areas.groupBy("zone").agg(*_zone_feature_aggregates(), centre)
    return (
        zones.where(needs_merge)
        .join(borders, "zone")
        .join(add_other_prefix(zones), "other_zone")
        .groupBy("zone")
        .agg(F.min(struct(_merge_cost(), "other_zone"))["other_zone"])
    )


def _drop_internal_borders(borders: DataFrame, components: DataFrame) -> DataFrame:
    """Map borders to the merged zones, drop internal ones and sum the lengths per zone pair."""
    return (
        map_nodes_to_components(
            map_nodes_to_components(borders, "zone", components),
            "other_zone",
            components,
        )
        .where(col("zone") != col("other_zone"))
        .groupBy("zone", "other_zone")
        .agg(F.sum("border_m").alias("border_m"))
    )


def reporting_zones(
    models: Models, min_residents: int = 100, max_population: int = 50_000
) -> DataFrame:
    """Assign each area to a contiguous zone with at least ``min_residents`` per broad ethnic band.

    A zone stops initiating merges at ``max_population`` residents, so a band that is rare everywhere
    cannot merge the whole country. Undersized capped zones and islands have ``meets_minimum`` false.
    """

    def materialize_all(*dfs: DataFrame) -> tuple:
        return run_concurrently(
            models.spark, *(partial(materialize_as_table, df) for df in dfs)
        )

    adjacency = area_adjacency(models.areas).select(*AREA_PAIR_COLUMNS, "border_m")
    areas, borders = materialize_all(
        _build_area_features(models).withColumn("zone", col("lsoa_code")),
        symmetrize_edges(adjacency, *AREA_PAIR_COLUMNS).toDF(
            "zone", "other_zone", "border_m"
        ),
    )
    meets_minimum = least(*BAND_POPULATION_COLUMNS) >= min_residents
    needs_merge = ~meets_minimum & (col("population") < max_population)
    while not (
        merge_pairs := materialize(
            _find_cheapest_neighbours(areas, borders, needs_merge)
        )
    ).isEmpty():
        components = materialize(connected_components(merge_pairs))
        areas, borders = materialize_all(
            map_nodes_to_components(areas, "zone", components),
            _drop_internal_borders(borders, components),
        )

    zone_stats = struct(
        F.min("lsoa_code").alias("zone_code"), *_zone_feature_aggregates()
    ).alias("of_zone")
    zoned_areas = with_group_totals(areas, ["zone"], zone_stats).select(
        "lsoa_code", "of_zone.*"
    )
    return zoned_areas.withColumn("meets_minimum", meets_minimum)
