"""Polygon ring simplification that preserves shared boundaries.

Spark finds the junctions, where rings meet or diverge, and pins them in every ring that contains
them. Rings that share a boundary have the same vertices between two pins, so a direction-invariant
Douglas-Peucker pass keeps the same ones in each, and the rings can be simplified independently.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from beatmart.functions.evaluation import let
from beatmart.functions.geometry import cross_product
from beatmart.session import ship_module_by_value
from beatmart.storage.scratch import materialize

ship_module_by_value(__name__)


def _distance_to_segment(point: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return point-to-segment distances, with points given as complex numbers.

    The endpoints are sorted so that floating-point rounding does not depend on direction.
    """
    start, end = np.minimum(a, b), np.maximum(a, b)
    offset, delta = point - start, end - start
    length_sq = delta.real**2 + delta.imag**2
    fraction = (offset.real * delta.real + offset.imag * delta.imag) / np.where(
        length_sq > 0, length_sq, 1
    )
    fraction = np.clip(fraction, 0, 1)
    return np.hypot(
        offset.real - fraction * delta.real, offset.imag - fraction * delta.imag
    )


def _douglas_peucker(points: np.ndarray, keep: np.ndarray, tolerance: float) -> None:
    """Update the ``keep`` mask in place, refining all segments between kept vertices at once."""
    candidates = np.flatnonzero(~keep)
    while len(candidates):
        kept_indices = np.flatnonzero(keep)
        segment = np.searchsorted(kept_indices, candidates)
        endpoints = points[kept_indices[segment - 1]], points[kept_indices[segment]]
        distance = _distance_to_segment(points[candidates], *endpoints)
        max_distance = np.zeros(len(kept_indices))
        np.maximum.at(max_distance, segment, distance)
        exceeds_tolerance = max_distance[segment] > tolerance
        # Keep both the first and last tied vertex so the result does not depend on direction.
        tied = np.flatnonzero(exceeds_tolerance & (distance == max_distance[segment]))
        segment_breaks = np.diff(segment[tied], prepend=-1, append=-1) != 0
        keep[candidates[tied[segment_breaks[:-1] | segment_breaks[1:]]]] = True
        candidates = candidates[exceeds_tolerance & ~keep[candidates]]


def _simplify_loops(
    loops: pa.ListArray, pins: pa.ListArray, tolerance: float
) -> pa.ListArray:
    """Simplify closed loops that start at a pinned vertex, given each loop's pinned indices."""
    vertices = loops.flatten()
    points = vertices.field("lon").to_numpy() + 1j * vertices.field("lat").to_numpy()
    offsets = np.append(0, np.cumsum(loops.value_lengths().to_numpy()))
    keep = np.zeros(len(points), bool)
    keep[
        np.repeat(offsets[:-1], pins.value_lengths().to_numpy())
        + pins.flatten().to_numpy()
    ] = True
    keep[offsets[1:] - 1] = True
    _douglas_peucker(points, keep, tolerance)
    cumulative_kept = np.append(0, np.cumsum(keep))
    return pa.ListArray.from_arrays(
        cumulative_kept[offsets].astype(np.int32), vertices.filter(keep)
    )


def _ring_to_cycle(ring: Column) -> Column:
    """Drop a ring's closing vertex and any consecutive duplicates."""
    cycle = F.filter(ring, lambda vertex, i: vertex != get(ring, i + 1))
    return let(
        cycle,
        lambda vertices: when(size(vertices) > 0, vertices).otherwise(
            F.slice(ring, 1, 1)
        ),
    )


def _rotate_cycle(cycle: Column, offset: Column) -> Column:
    return concat(F.slice(cycle, offset + 1, size(cycle)), F.slice(cycle, 1, offset))


def _anchor_vertices(cycle: Column) -> Column:
    """Return three vertices that span a ring, independent of its start vertex and winding order."""

    def with_apex(endpoints: Column) -> Column:
        heights = transform(
            F.filter(cycle, lambda vertex: ~array_contains(endpoints, vertex)),
            lambda vertex: struct(
                F.abs(cross_product(endpoints[0], endpoints[1], vertex)),
                vertex.alias("apex"),
            ),
        )
        return array_compact(array_append(endpoints, array_max(heights)["apex"]))

    return let(array(array_min(cycle), array_max(cycle)), with_apex)


def simplify_rings(rings: DataFrame, tolerance: float) -> DataFrame:
    """Simplify the ``ring`` column, staying within ``tolerance`` of every dropped vertex."""
    cycle, coord_cols = col("cycle"), ["lon", "lat"]
    cycles = rings.withColumns(
        {"cycle": _ring_to_cycle(col("ring")), "ring_id": monotonically_increasing_id()}
    )
    cycles = materialize(cycles.drop("ring"))
    triples = arrays_zip(
        _rotate_cycle(cycle, size(cycle) - 1).alias("before"),
        cycle.alias("vertex"),
        _rotate_cycle(cycle, lit(1)).alias("after"),
    )
    # Adding zero normalizes -0.0 to 0.0, so both hash to the same value.
    previous_hash, next_hash = (
        xxhash64(*(col(f"col.{neighbour}.{axis}") + 0.0 for axis in coord_cols))
        for neighbour in ("before", "after")
    )
    vertices = cycles.select("ring_id", posexplode(triples)).select(
        "ring_id",
        "pos",
        "col.vertex.*",
        xxhash64(
            least(previous_hash, next_hash), greatest(previous_hash, next_hash)
        ).alias("passage"),
    )
    junctions = materialize(
        vertices.groupBy(coord_cols)
        .agg((F.min("passage") < F.max("passage")).alias("is_junction"))
        .where("is_junction")
        .select(coord_cols)
    )

    # A ring with fewer than three junctions could collapse, so pin its anchor vertices as well.
    constrained_rings = (
        vertices.join(junctions, coord_cols)
        .groupBy("ring_id")
        .agg(size(collect_set(struct(*coord_cols))).alias("junctions"))
        .where(col("junctions") >= 3)
    )
    anchors = cycles.join(constrained_rings, "ring_id", "left_anti").select(
        inline(_anchor_vertices(cycle))
    )
    pins = (
        vertices.join(junctions.union(anchors), coord_cols, "left_semi")
        .groupBy("ring_id")
        .agg(collect_list("pos").alias("pins"), F.min("pos").alias("start"))
    )

    @arrow_udf("array<struct<lon: double, lat: double>>")
    def simplify_udf(loops: pa.Array, pinned_indices: pa.Array) -> pa.Array:
        return _simplify_loops(loops, pinned_indices, tolerance)

    start = col("start")
    loop = array_append(_rotate_cycle(cycle, start), get(cycle, start))
    ring = simplify_udf(loop, transform("pins", lambda i: i - start))
    return cycles.join(pins, "ring_id").withColumn("ring", ring).select(rings.columns)
