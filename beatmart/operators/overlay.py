"""Polygon overlay: intersection areas between two map layers.

Spark joins shapes whose bounding boxes overlap. Each intersection is then computed exactly by slab
decomposition: no edges end or cross within a horizontal slab, so the regions between them are
trapezoids. Holes, self-intersecting rings and overlapping shapes need no special handling.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
)

from beatmart.functions.geometry import BBOX_COLUMNS, bounding_box
from beatmart.operators.box_join import box_level, join_overlapping_boxes
from beatmart.operators.joins import hint_sort_merge_join
from beatmart.session import run_concurrently, ship_module_by_value, shuffle_partitions
from beatmart.storage.scratch import materialize, materialize_with_aggregates

ship_module_by_value(__name__)

# An overlay case intersects its subject with the union of its covers, then subtracts its masks.
_SUBJECT, _COVER, _MASK = range(3)
_VERTICES_PER_BATCH = 50_000
_VERTICES_PER_BAND = 20_000
_EPSILON = 1e-9


class _Sides(NamedTuple):
    """Edge segments, each with the slab it spans and its x coordinates at the bottom and top."""

    slab: np.ndarray
    shape: np.ndarray
    bottom: np.ndarray
    top: np.ndarray

    def pick(self, indexer: np.ndarray) -> "_Sides":
        return _Sides(*(values[indexer] for values in self))


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _split_edges_into_slabs(
    x: np.ndarray, y: np.ndarray, ring: np.ndarray, shape: np.ndarray, case: np.ndarray
) -> tuple[_Sides, np.ndarray, np.ndarray]:
    """Split edges at every vertex y in their case; also return each slab's case and height."""
    # Offset case n to the y range [2n, 2n + 1] so that all cases share one sorted array.
    y = y + 2 * case
    clipped_y = np.clip(y, 2 * case, 2 * case + 1)
    start = np.flatnonzero((ring[:-1] == ring[1:]) & (clipped_y[:-1] != clipped_y[1:]))
    low, high = np.where(
        y[start] < y[start + 1], (start, start + 1), (start + 1, start)
    )
    bounds, bound_idx = np.unique(clipped_y, return_inverse=True)

    num_slabs = bound_idx[high] - bound_idx[low]
    slab = np.arange(num_slabs.sum()) + np.repeat(
        bound_idx[high] - np.cumsum(num_slabs), num_slabs
    )
    low, high = np.repeat(low, num_slabs), np.repeat(high, num_slabs)
    slope = (x[high] - x[low]) / (y[high] - y[low])
    bottom, top = (x[low] + (bounds[idx] - y[low]) * slope for idx in (slab, slab + 1))
    return (
        _Sides(slab, shape[low], bottom, top),
        (bounds[:-1] // 2).astype(int),
        np.diff(bounds),
    )


def _covered_widths(
    edges: _Sides, shape_roles: np.ndarray, num_slabs: int
) -> np.ndarray:
    """Return the mean covered width of each slab, given edges sorted from west to east."""
    # Even-odd rule: within a slab, a shape's edges alternate between entering and leaving it.
    step = np.empty(len(edges.slab), int)
    step[np.argsort(edges.shape, kind="stable")] = 1 - 2 * (np.arange(len(step)) % 2)
    role = shape_roles[edges.shape]
    subject, cover, mask = (
        np.cumsum(step * (role == r)) > 0 for r in (_SUBJECT, _COVER, _MASK)
    )
    gap_widths = np.diff(edges.bottom + edges.top, append=0) / 2
    return np.bincount(edges.slab, gap_widths * (subject & cover & ~mask), num_slabs)


def _compute_surface_areas(
    cases: pa.ListArray, south: np.ndarray, north: np.ndarray
) -> np.ndarray:
    """Compute each case's surface area between two latitudes, in square degrees."""
    shapes = cases.flatten()
    rings = shapes.field("rings").flatten()
    ring = _parent_indices(rings)
    shape = _parent_indices(shapes.field("rings"))[ring]
    case = _parent_indices(cases)[shape]
    lon, lat = (rings.flatten().field(axis).to_numpy() for axis in ("lon", "lat"))
    normalized_lat = (lat - south[case]) / (north - south)[case]
    edges, slab_to_case, height = _split_edges_into_slabs(
        lon, normalized_lat, ring, shape, case
    )

    surface_areas = np.zeros(len(cases))
    roles = shapes.field("role").to_numpy()
    while len(edges.slab):
        edges = edges.pick(np.lexsort((edges.bottom + edges.top, edges.slab)))
        dx_bottom = np.diff(edges.bottom)
        dx_top = np.diff(edges.top)
        tolerance = 1e-13 * (1 + np.abs(edges.bottom[1:]) + np.abs(edges.top[1:]))
        crosses = (np.diff(edges.slab) == 0) & (
            np.minimum(dx_bottom, dx_top) < -tolerance
        )
        split = np.zeros(len(height))
        split[edges.slab[1:][crosses]] = dx_bottom[crosses] / (
            dx_bottom[crosses] - dx_top[crosses]
        )
        needs_split = split[edges.slab] > 0
        widths = _covered_widths(edges.pick(~needs_split), roles, len(height))
        surface_areas += np.bincount(slab_to_case, widths * height, len(cases))

        # Where two edges cross, split the slab at the intersection and reprocess both parts.
        pending = edges.pick(needs_split)
        slab_ids, lower = np.unique(pending.slab, return_inverse=True)
        split_x = pending.bottom + split[pending.slab] * (pending.top - pending.bottom)
        halves = zip(
            (lower, pending.shape, pending.bottom, split_x),
            (lower + len(slab_ids), pending.shape, split_x, pending.top),
        )
        edges = _Sides(*map(np.concatenate, halves))
        slab_to_case = np.tile(slab_to_case[slab_ids], 2)
        height = np.append(split[slab_ids], 1 - split[slab_ids]) * np.tile(
            height[slab_ids], 2
        )
    return surface_areas * (north - south)


def _compute_surface_areas_batched(
    cases: pa.Array, south: pa.Array, north: pa.Array
) -> pa.Array:
    """Run ``_compute_surface_areas`` in batches to keep its intermediate arrays small."""
    shape_rings = cases.flatten().field("rings")
    ring_to_case = _parent_indices(cases)[_parent_indices(shape_rings)]
    vertex_counts = np.bincount(
        ring_to_case, shape_rings.flatten().value_lengths(), len(cases)
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(vertex_counts) // _VERTICES_PER_BATCH, prepend=-1)
    )
    batches = [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(cases)])]
    results = [
        _compute_surface_areas(cases[b], south[b].to_numpy(), north[b].to_numpy())
        for b in batches
    ]
    return pa.array(np.concatenate([np.empty(0), *results]))


def _assign_shape_ids(shapes: DataFrame) -> tuple[DataFrame, list[int]]:
    """Deduplicate shapes and add a bounding box and ``id``; also return the distinct box levels."""
    deduplicated = shapes.where(size("rings") > 0).select("code", "rings").distinct()
    with_bbox = deduplicated.withColumns(bounding_box(flatten("rings")))
    with_ids = with_bbox.withColumns(
        {"level": box_level(), "id": monotonically_increasing_id()}
    )
    with_ids, stats = materialize_with_aggregates(with_ids, levels=collect_set("level"))
    return with_ids, stats["levels"]


def _tag_rings_with_role(role: int) -> Column:
    return struct(lit(role).alias("role"), "rings")


def _collapse_outside_vertices(
    rings: Column, is_outside: Callable[[Column], Column]
) -> Column:
    """Collapse each run of consecutive vertices outside a half-plane to its two endpoints."""

    def simplify_ring(ring: Column) -> Column:
        def should_keep(vertex: Column, idx: Column) -> Column:
            before = get(ring, idx - 1)
            after = get(ring, idx + 1)
            return ~(
                is_outside(vertex) & is_outside(before) & is_outside(after)
            ).eqNullSafe(True)

        return F.filter(ring, should_keep)

    return transform(rings, simplify_ring)


def simplify_rings_outside_box() -> Column:
    """Simplify a row's ``rings`` outside its ``BBOX_COLUMNS``, preserving the geometry inside."""
    outside_predicates = (
        lambda vertex: vertex["lat"] < col("min_lat"),
        lambda vertex: vertex["lat"] > col("max_lat"),
        lambda vertex: vertex["lon"] < col("min_lon"),
        lambda vertex: vertex["lon"] > col("max_lon"),
    )
    return reduce(_collapse_outside_vertices, outside_predicates, col("rings")).alias(
        "rings"
    )


def _find_overlap_masks(shapes: DataFrame, levels: list[int]) -> DataFrame:
    """Collect overlapping lower-id shapes with the same code as ``masks``, to avoid double counting."""
    multipart_codes = shapes.groupBy("code").count().where(col("count") > 1)
    boxes = shapes.join(multipart_codes, "code", "left_semi").select(
        "id", "code", *BBOX_COLUMNS, "level"
    )
    return (
        join_overlapping_boxes(boxes, boxes, levels, same=["code"])
        .where(col("other_id") < col("id"))
        .join(shapes.select(col("id").alias("other_id"), "rings"), "other_id")
        .select("id", simplify_rings_outside_box())
        .groupBy("id")
        .agg(collect_list(_tag_rings_with_role(_MASK)).alias("masks"))
    )


def _split_into_bands(shapes: DataFrame) -> DataFrame:
    """Split the bounding box of a shape with many vertices into horizontal bands for parallelism."""
    num_bands, band = col("bands"), col("band")
    height = (col("max_lat") - col("min_lat")) / num_bands
    band_bounds = {
        "min_lat": col("min_lat") + band * height,
        "max_lat": col("max_lat") - (num_bands - 1 - band) * height,
    }
    return (
        shapes.withColumn("bands", ceil(size(flatten("rings")) / _VERTICES_PER_BAND))
        .withColumn("band", explode(sequence(lit(0), num_bands - 1)))
        .withColumns(band_bounds)
    )


def _build_overlay_cases(
    areas: DataFrame, other_areas: DataFrame, levels: list[int]
) -> DataFrame:
    """Build one row per band and candidate ``other_code``, with its ``covers`` and ``masks``.

    Each shape is also overlaid on itself, with a null ``other_code``, to get its total area.
    """
    bands = _split_into_bands(areas)
    band_key = ["id", "band"]
    covers = (
        join_overlapping_boxes(bands.drop("rings"), other_areas.drop("rings"), levels)
        .join(other_areas.select(col("id").alias("other_id"), "rings"), "other_id")
        .select(
            *band_key,
            "other_code",
            "other_min_lat",
            "other_max_lat",
            simplify_rings_outside_box(),
        )
    )
    subjects = bands.join(_find_overlap_masks(areas, levels), "id", "left")
    return (
        covers.unionByName(bands.select(*band_key, "rings"), allowMissingColumns=True)
        .repartition(shuffle_partitions(areas.sparkSession), *band_key)
        .groupBy(*band_key, "other_code")
        .agg(
            collect_list(_tag_rings_with_role(_COVER)).alias("covers"),
            F.min("other_min_lat").alias("other_min_lat"),
            F.max("other_max_lat").alias("other_max_lat"),
        )
        .join(hint_sort_merge_join(subjects), band_key)
    )


def overlay_shares(areas: DataFrame, other_areas: DataFrame) -> DataFrame:
    """Compute the ``share`` of each ``code``'s surface area covered by each ``other_code``.

    Both inputs have one row per shape, with ``code`` and ``rings``. A shape's interior follows the
    even-odd rule, and an area is the union of its shapes. Rows are deduplicated before the join,
    and each pair carries only the covering shape's vertices that affect its intersection.
    """
    (areas, levels), (other_areas, other_levels) = run_concurrently(
        areas.sparkSession,
        partial(_assign_shape_ids, areas),
        partial(_assign_shape_ids, other_areas),
    )
    cases = _build_overlay_cases(areas, other_areas, list({*levels, *other_levels}))
    surface_area = arrow_udf(_compute_surface_areas_batched, "double")(
        concat(
            array(_tag_rings_with_role(_SUBJECT)), "covers", coalesce("masks", array())
        ),
        greatest("min_lat", "other_min_lat"),
        least("max_lat", "other_max_lat"),
    )
    bbox_area = (col("max_lon") - col("min_lon")) * (col("max_lat") - col("min_lat"))
    overlaps = materialize(
        cases.where(bbox_area > 0)
        .withColumn("surface", surface_area)
        .groupBy("code", "other_code")
        .agg(
            F.sum("surface").alias("surface"),
            F.sum(bbox_area * _EPSILON).alias("noise"),
        )
        .where(col("surface") > col("noise"))
    )
    is_total = col("other_code").isNull()
    totals = overlaps.where(is_total).select("code", col("surface").alias("whole"))
    share = least(col("surface") / col("whole"), lit(1.0)).alias("share")
    return (
        overlaps.where(~is_total)
        .join(totals, "code")
        .select("code", "other_code", share)
    )
