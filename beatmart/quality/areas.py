"""Audits of the area tables for code consistency across sources and geometry validity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    signum,
    size,
    sqrt,
    when,
    zip_with,
)

from beatmart.functions.evaluation import let
from beatmart.functions.geometry import POSITION_COLUMNS, rings_of, cross_product
from beatmart.functions.rates import total
from beatmart.operators.columns import union_batches
from beatmart.operators.joins import hint_sort_merge_join
from beatmart.operators.spatial_join import RING_KEY, ShapeIndex
from beatmart.plans.placement import distinct_boundaries
from beatmart.storage.scratch import materialize

_SOURCES = ("boundary", "census", "imd", "lookup")


def area_source_coverage(
    boundaries: DataFrame, census: DataFrame, imd: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Count each area code's rows per source and its distinct names and ranks across sources."""

    def normalize_source(
        df: DataFrame, source: str, code_col: str, **extra_cols: str
    ) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            col(code_col).alias("lsoa_code"),
            *(col(source_col).alias(name) for name, source_col in extra_cols.items()),
        )

    all_sources = union_batches(
        normalize_source(boundaries, "boundary", "lsoa21cd", name="lsoa21nm"),
        normalize_source(census, "census", "lsoa21cd"),
        normalize_source(
            imd, "imd", "lsoa_code_2021", name="lsoa_name_2021", rank="imd_rank"
        ),
        normalize_source(lookup, "lookup", "new_code"),
    ).where(col("lsoa_code").isNotNull())
    row_counts = {
        source: total(when(col("source") == source, col("count")))
        for source in _SOURCES
    }
    return (
        all_sources.groupBy(all_sources.columns)
        .count()
        .groupBy("lsoa_code")
        .agg(
            *(count.alias(f"{source}_rows") for source, count in row_counts.items()),
            (least(*row_counts.values()) > 0).alias("in_all"),
            count_distinct("name").alias("name_count"),
            count_distinct("rank").alias("rank_count"),
        )
    )


def _cell_size(axis: str) -> Column:
    """Return a ring's grid cell size, balancing edges per cell against cells per edge."""
    coords = col(f"{axis}s")
    num_edges = size(f"{axis}s") - 1
    extent = col(f"max_{axis}") - col(f"min_{axis}")
    deltas = zip_with(
        F.slice(coords, 1, num_edges), F.slice(coords, 2, num_edges), lambda a, b: b - a
    )
    total_distance = aggregate(deltas, lit(0.0), lambda acc, delta: acc + F.abs(delta))
    return greatest(
        2 * extent / sqrt(num_edges + 1), total_distance / (num_edges + 1), lit(1e-9)
    )


def _find_self_intersections(index: ShapeIndex) -> DataFrame:
    """Return the ``fid`` of each shape with a self-intersecting ring.

    Each ring is gridded with a few edges per cell, and only edges sharing a cell are compared.
    """

    def explode_cells(axis: str) -> Column:
        endpoint_cells = (
            floor(col(end)[axis] / col(f"{axis}_size")) for end in ("tail", "head")
        )
        return explode(sequence(*endpoint_cells))

    def straddles_line(tail: str, head: str, point_a: str, point_b: str) -> Column:
        orientations = [
            signum(cross_product(col(tail), col(head), col(end)))
            for end in (point_a, point_b)
        ]
        return orientations[0] * orientations[1] < 0

    cell_sizes = {f"{axis}_size": _cell_size(axis) for axis in POSITION_COLUMNS}
    join_keys = [*RING_KEY, "fid", "column", "row"]
    edges = (
        index.edges(*RING_KEY, "fid", **cell_sizes)
        .withColumn("column", explode_cells("lon"))
        .withColumn("row", explode_cells("lat"))
        .select(*join_keys, "tail", "head")
    )
    edge_pairs = edges.join(
        hint_sort_merge_join(
            edges.withColumnsRenamed({"tail": "start", "head": "end"})
        ),
        join_keys,
    )
    intersects = straddles_line("tail", "head", "start", "end") & straddles_line(
        "start", "end", "tail", "head"
    )
    return edge_pairs.where(intersects).select("fid").distinct()


def _find_outside_label_points(index: ShapeIndex) -> DataFrame:
    """Return the ``fid`` of each shape whose label point is not strictly inside any of its rings."""
    label_points = index.rings.where(col("ring_index") == 0).select(
        "shape_id", "fid", *POSITION_COLUMNS
    )
    interior_points = index.rings_at(label_points, same=["shape_id"]).where(
        ~col("on_edge")
    )
    return (
        label_points.dropna()
        .join(interior_points, "shape_id", "left_anti")
        .select("fid")
    )


def boundary_defects(raw_boundaries: DataFrame) -> DataFrame:
    """Return one row per feature and defect that would drop, misassign or duplicate searches."""
    code, rings = col("lsoa_code"), col("rings")
    features = materialize(
        distinct_boundaries(raw_boundaries.drop("lsoa21nm")).select(
            "fid",
            code,
            "copies",
            *POSITION_COLUMNS,
            col("geometry_wkt").isNotNull().alias("has_text"),
            let(col("lsoa_polygon"), rings_of).alias("rings"),
        )
    )
    index = ShapeIndex.build(features.select("fid", *POSITION_COLUMNS, rings))
    row_checks = {
        "repeated": col("copies") > 1,
        "no_code": code.isNull(),
        "no_geometry": ~col("has_text"),
        "unreadable": col("has_text") & rings.isNull(),
        "not_polygon": array_size(rings) == 0,
    }
    row_defects = array_compact(
        array(*(when(condition, name) for name, condition in row_checks.items()))
    )

    codes = features.groupBy(code).agg((F.min("fid") < F.max("fid")).alias("is_shared"))
    features_by_defect = {
        "shared_code": features.join(codes.where("is_shared"), "lsoa_code"),
        "self_crossing": _find_self_intersections(index),
        "nested_ring": index.enclosing_rings(["fid"]).select("fid").distinct(),
        "label_outside": _find_outside_label_points(index),
    }
    defects = union_batches(
        features.select("fid", explode(row_defects).alias("defect")),
        *(
            df.select("fid", lit(name).alias("defect"))
            for name, df in features_by_defect.items()
        ),
    )
    return defects.join(features.select("fid", code), "fid")
