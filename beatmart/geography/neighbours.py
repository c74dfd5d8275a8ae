"""Area adjacency, hotspot detection and spatial smoothing of search rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from beatmart.functions.geometry import (
    POSITION_COLUMNS,
    haversine_distance_m,
    point_from_columns,
)
from beatmart.functions.rates import ratio
from beatmart.operators.components import symmetrize_edges, with_component
from beatmart.operators.joins import with_group_totals
from beatmart.operators.ranking import top_fraction
from beatmart.operators.smoothing import smooth
from beatmart.operators.spatial_join import ShapeIndex
from beatmart.plans.placement import filter_coded_areas
from beatmart.storage.scratch import materialize, materialize_with_aggregates

AREA_PAIR_COLUMNS = ("lsoa_code", "neighbour_code")
_SIGNIFICANT_Z = 1.96


def area_adjacency(areas: ShapeIndex) -> DataFrame:
    """Return adjacent area pairs with their shared segment count and border length in metres.

    Adjacent areas share border vertices, so grouping by segment finds every pair without
    evaluating a spatial predicate.
    """
    start = least("tail", "head")
    end = greatest("tail", "head")
    segment_key = [start[axis].alias(f"start_{axis}") for axis in POSITION_COLUMNS]
    segment_key += [end[axis].alias(f"end_{axis}") for axis in POSITION_COLUMNS]
    length_m = haversine_distance_m(
        point_from_columns("start_"), point_from_columns("end_")
    )
    remaining_codes = F.slice("codes", col("place") + 2, size("codes"))
    return (
        filter_coded_areas(areas)
        .edges("lsoa_code")
        .where(col("tail") != col("head"))
        .groupBy(segment_key)
        .agg(sort_array(collect_set("lsoa_code")).alias("codes"))
        .select("*", posexplode("codes").alias("place", "lsoa_code"))
        .withColumn("neighbour_code", explode(remaining_codes))
        .groupBy(*AREA_PAIR_COLUMNS)
        .agg(count("*").alias("shared_segments"), F.sum(length_m).alias("border_m"))
    )


def local_hotspot_scores(counts: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score of ln(1 + ``searches``) over each area and its neighbours."""
    value = col("value")
    areas, stats = materialize_with_aggregates(
        counts.select("lsoa_code", "searches", log1p("searches").alias("value")),
        n=count("*"),
        mean=avg(value),
        deviation=when(F.min(value) < F.max(value), stddev_pop(value)),
    )
    n = stats["n"]
    mean = stats["mean"]
    stddev = stats["deviation"]
    neighbour_totals = (
        symmetrize_edges(adjacency, *AREA_PAIR_COLUMNS)
        .join(
            areas.select(col("lsoa_code").alias("neighbour_code"), value),
            "neighbour_code",
        )
        .groupBy("lsoa_code")
        .agg(count("*").alias("neighbours"), F.sum(value).alias("around"))
    )
    k = col("neighbours") + 1
    z_score = col("z_score")
    excess = value + col("around") - k * lit(mean)
    standard_error = lit(stddev) * sqrt(k * try_divide(n - k, lit(n - 1)))
    label = when(z_score >= _SIGNIFICANT_Z, "hot").when(
        z_score <= -_SIGNIFICANT_Z, "cold"
    )
    return (
        areas.join(neighbour_totals, "lsoa_code", "left")
        .fillna(0, ["neighbours", "around"])
        .withColumn("z_score", ratio(excess, standard_error))
        .select("lsoa_code", "searches", "neighbours", z_score)
        .withColumn("verdict", label.otherwise("neither"))
    )


def hotspot_regions(counts: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Group adjacent areas in the top 20% by search count into regions, keyed by lowest area code."""
    areas = materialize(counts.select("lsoa_code", "searches"))
    hotspots = materialize(
        top_fraction(areas, "searches", 5).where(col("searches") > 0)
    )
    edges = adjacency.select(*AREA_PAIR_COLUMNS)
    for join_key in AREA_PAIR_COLUMNS:
        edges = edges.join(
            hotspots.select(col("lsoa_code").alias(join_key)), join_key, "left_semi"
        )
    return with_group_totals(
        materialize(with_component(hotspots, "lsoa_code", edges)),
        ["component"],
        F.min("lsoa_code").alias("region_code"),
        count("*").alias("region_areas"),
        F.sum("searches").alias("region_searches"),
    ).drop("component")


def smoothed_area_rates(rates: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Smooth each area's rate by averaging it with the mean of its neighbours' smoothed rates."""
    node_values = rates.select(
        col("lsoa_code").alias("node"), col("rate").alias("value")
    ).dropna()
    smoothed = smooth(materialize(node_values), adjacency.select(*AREA_PAIR_COLUMNS))
    return smoothed.toDF("lsoa_code", "rate", "neighbours", "smoothed_rate")
