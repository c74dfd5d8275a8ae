import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from beatmart.functions.geometry import BBOX_COLUMNS
from beatmart.operators.box_join import box_level, join_overlapping_boxes
from beatmart.operators.columns import literal_frame
from beatmart.operators.density import density_clusters
from beatmart.operators.overlay import overlay_shares, simplify_rings_outside_box
from beatmart.plans.models import Models
from beatmart.plans.placement import (
    assign_single_area,
    index_areas,
    locate_searches,
    polygon_rings,
)
from tests.builders import area, box, frame, location, make_search
from tests.support import assert_same_rows, sorted_rows


def locate_point_in_ring(ring, x, y) -> str:
    """Classify a point as inside, on or outside a ring using exact integer arithmetic."""
    crossings = 0
    for (x1, y1), (x2, y2) in pairwise(ring):
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross_product == 0 and (x - x1) * (x - x2) <= 0 and (y - y1) * (y - y2) <= 0:
            return "on"
        crossings += (y1 > y) != (y2 > y) and cross_product * (y2 - y1) > 0
    return "in" if crossings % 2 else "out"


def random_ring(rng, size: int, n_vertices: int) -> list[tuple]:
    west = rng.randint(-16, 16 - size)
    south = rng.randint(-16, 16 - size)
    ring = [
        (west + rng.randint(0, size), south + rng.randint(0, size))
        for _ in range(n_vertices)
    ]
    return ring + ring[:1]


@pytest.mark.parametrize("ring_rule", ["any_ring", "even_odd"])
def test_point_in_polygon_join_matches_brute_force(either_spark, ring_rule):
    rng = random.Random(4)
    shapes = [
        [
            random_ring(rng, rng.choice([1, 3, 10, 32]), n_vertices)
            for _ in range(rng.randint(1, 3))
        ]
        for n_vertices in [3, 4, 5, 8, 40, 200] * 3
    ]
    points = [*product(range(-17, 18), repeat=2), *[(0, 1)] * 50]

    def contains(shape, point) -> bool:
        relations = [locate_point_in_ring(ring, *point) for ring in shape]
        if ring_rule == "any_ring":
            return "in" in relations
        return "on" not in relations and relations.count("in") % 2 == 1

    matches = [
        (
            x / 64,
            y / 64,
            [f"{n:02d}" for n, shape in enumerate(shapes) if contains(shape, (x, y))],
        )
        for x, y in points
    ]
    matches += [(None, 0.0, []), (1e300, -1e300, [])]
    scaled_shapes = [
        [[(x / 64, y / 64) for x, y in ring] for ring in shape] for shape in shapes
    ]
    tables = {
        "lsoa_raw": [
            area(n, f"{n:02d}", *shape) for n, shape in enumerate(scaled_shapes)
        ],
        "searches_raw": [
            make_search(location=location(lon, lat)) for lon, lat, _ in matches
        ],
    }
    models = Models(
        either_spark, {n: frame(either_spark, n, rows) for n, rows in tables.items()}
    )
    inputs = models.searches, *models.places_and_areas(models.searches)
    if ring_rule == "any_ring":
        expected = [
            (*coords, code) for *coords, codes in matches for code in codes or [None]
        ]
        assert_same_rows(
            locate_searches(*inputs).select("lon", "lat", "lsoa_code"), expected
        )
    else:
        expected = [
            (*coords, min(codes, default=None), len(codes))
            for *coords, codes in matches
        ]
        assert_same_rows(
            assign_single_area(*inputs).drop("force_name", "search_date"), expected
        )


def test_tiny_polygon_is_matched_without_extra_grid_level(spark):
    areas = [area(n, "A", box(n, 0, n + 1, 1)) for n in range(60)]
    tiny_area = area(60, "B", box(-1e-4, 5, 1e-4, 5.0001))
    index = index_areas(frame(spark, "lsoa_raw", [*areas, tiny_area]))
    points_df = literal_frame(
        spark, [(0.0, 5.00005), (0.5, 5.00005)], "lon double, lat double"
    )
    assert index.levels == [0]
    assert_same_rows(index.locate(points_df, ["fid"]), [(0.0, 5.00005, 60)])


def test_locate_uses_only_equi_joins_and_no_python_udf(either_spark, capsys):
    index = index_areas(
        frame(either_spark, "lsoa_raw", [area(1, "A", box(0, 0, 1, 1))])
    )
    index.locate(
        literal_frame(either_spark, [(0.5, 0.5)], "lon double, lat double"), []
    ).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("NestedLoop", "Cartesian", "Python", "lambdafunction")
    )
    assert ("BroadcastHashJoin" in plan) == index.is_small
    assert ("SortMergeJoin" in plan) != index.is_small


def test_box_join_returns_each_overlapping_pair_once_across_sizes(spark):
    rng = random.Random(5)
    boxes = []
    for box_id in range(150):
        x = rng.uniform(-1, 1)
        y = rng.uniform(-1, 1)
        size = 10 ** rng.uniform(-3, 1)
        boxes.append((box_id, x, y, x + size * rng.random(), y + size * rng.random()))
    expected = [
        (a[0], b[0])
        for a, b in product(boxes, boxes)
        if max(a[1], b[1]) < min(a[3], b[3]) and max(a[2], b[2]) < min(a[4], b[4])
    ]
    schema = "id long, min_lon double, min_lat double, max_lon double, max_lat double"
    boxes_df = literal_frame(spark, boxes, schema).withColumn("level", box_level())
    pairs_df = join_overlapping_boxes(
        boxes_df, boxes_df, {row.level for row in boxes_df.collect()}
    )
    assert_same_rows(pairs_df.select("id", "other_id"), expected)


def make_shapes_df(spark, *areas):
    rings_df = polygon_rings(frame(spark, "lsoa_raw", areas))
    return rings_df.select(col("lsoa_code").alias("code"), "rings")


def test_overlay_handles_holes_unions_and_self_intersections(spark):
    current_df = make_shapes_df(
        spark,
        area(1, "ring", box(0, 0, 4, 4), box(1, 1, 3, 3)),
        area(2, "union", box(10, 0, 12, 1)),
        area(3, "union", box(11, 0, 13, 1)),
        area(4, "bow", [(20, 0), (22, 2), (22, 0), (20, 2), (20, 0)]),
        area(5, "flat", [(0, 0), (1, 1), (2, 2), (0, 0)]),
    )
    new_df = make_shapes_df(
        spark,
        area(1, "in the hole", box(1, 1, 3, 3)),
        area(2, "beside", box(4, 0, 5, 4)),
        area(3, "half", [(0, 0), (4, 4), (4, 0), (0, 0)]),
        area(4, "twice", box(10.5, 0, 11.5, 1)),
        area(5, "twice", box(11, -1, 12, 2)),
        area(6, "low", box(19, 0, 23, 0.5)),
    )
    expected = [("ring", "half", 0.5), ("union", "twice", 0.5), ("bow", "low", 0.125)]
    assert_same_rows(overlay_shares(current_df, new_df), expected)


def test_overlay_handles_large_polygon_split_into_bands(spark):
    angles = np.linspace(0, 2 * math.pi, 44_000, endpoint=False)
    circle = list(zip(np.cos(angles).tolist(), np.sin(angles).tolist()))
    disc_df = make_shapes_df(spark, area(1, "disc", circle + circle[:1]))
    new_df = make_shapes_df(
        spark, area(1, "quarter", box(0, 0, 2, 2)), area(2, "half", box(-2, -2, 0, 2))
    )
    assert_same_rows(
        overlay_shares(disc_df, new_df),
        [("disc", "quarter", 0.25), ("disc", "half", 0.5)],
    )


def test_simplification_keeps_vertices_inside_box_and_drops_most_others(spark):
    angles = np.linspace(0, 2 * math.pi, 4000, endpoint=False)
    circle = list(zip(np.cos(angles).tolist(), np.sin(angles).tolist()))
    disc_df = make_shapes_df(spark, area(1, "disc", circle + circle[:1]))
    with_bbox_df = disc_df.withColumns(
        dict(zip(BBOX_COLUMNS, map(lit, (-0.1, 0.9, 0.1, 1.1))))
    )
    [ring] = with_bbox_df.select(simplify_rings_outside_box()).first().rings
    inside = {(lon, lat) for lon, lat in circle if abs(lon) <= 0.1 and lat > 0}
    assert (
        inside <= set(map(tuple, ring))
        and len(ring) < len(inside) + 10
        and ring[0] == ring[-1]
    )


def test_overlay_deduplicates_shapes_before_joining(spark):
    copies = explode(array_repeat(lit(0), 20_000))
    current_df = make_shapes_df(spark, area(1, "old", box(0, 0, 2, 2))).withColumn(
        "copy", copies
    )
    new_df = make_shapes_df(spark, area(1, "new", box(1, 0, 3, 2))).withColumn(
        "copy", copies
    )
    assert_same_rows(overlay_shares(current_df, new_df), [("old", "new", 0.5)])


def test_overlay_of_self_intersecting_rings_matches_raster_approximation(spark):
    rng = random.Random(6)
    rings = [random_ring(rng, 24, 9) for _ in range(6)]
    x, y = np.meshgrid(
        np.arange(-16, 16, 0.04) + 0.0137, np.arange(-16, 16, 0.04) + 0.0211
    )

    def rasterize(ring):
        crossings = (
            ((y1 > y) != (y2 > y))
            & (((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) * (y2 - y1) > 0)
            for (x1, y1), (x2, y2) in pairwise(ring)
        )
        return sum(crossings) % 2 == 1

    masks = [rasterize(ring) for ring in rings]
    shapes = make_shapes_df(
        spark, *(area(n, str(n), ring) for n, ring in enumerate(rings))
    )
    actual = {
        (int(a), int(b)): share
        for a, b, share in sorted_rows(overlay_shares(shapes, shapes))
    }
    for a, b in product(range(6), repeat=2):
        expected_share = (masks[a] & masks[b]).sum() / masks[a].sum()
        assert actual.get((a, b), 0) == pytest.approx(expected_share, abs=0.003)


def reference_dbscan(points, radius_m, min_weight) -> list[tuple]:
    lon, lat = np.radians([point[:2] for point in points]).T
    haversine = np.sin((lat - lat[:, None]) / 2) ** 2
    haversine += (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    adjacency = haversine <= math.sin(radius_m / 6_371_000 / 2) ** 2
    is_core = adjacency @ np.array([point[2] for point in points]) >= min_weight
    labels = np.arange(len(points))
    while not np.array_equal(
        labels,
        new_labels := np.where(adjacency & is_core, labels, len(points)).min(axis=1),
    ):
        labels = new_labels
    return [
        (
            (*point, "noise", None, None)
            if labels[n] == len(points)
            else (*point, "core" if is_core[n] else "border", *points[labels[n]][:2])
        )
        for n, point in enumerate(points)
    ]


def test_density_clusters_match_brute_force(either_spark):
    rng = random.Random(7)
    points = [
        (rng.uniform(0, 0.05), rng.uniform(51, 51.03), rng.choice([1, 1, 4]))
        for _ in range(300)
    ]
    # Dense groups about one radius apart, so their connectivity depends on only a few point pairs.
    for group in range(24):
        lon, lat = 1 + group * 0.00345, 51 + group % 2 * 0.0002
        points += [
            (lon + rng.uniform(0, 7e-4), lat + rng.uniform(0, 3e-4), 1)
            for _ in range(30)
        ]
    points += [
        (179.9995, 0.0, 5),
        (-179.9995, 0.0, 5),
        (0.0, 89.9995, 5),
        (180.0, 89.9995, 5),
    ]
    points_df = literal_frame(
        either_spark, points, "lon double, lat double, searches long"
    )
    clusters_df = density_clusters(points_df, "searches", 200, 8)
    flattened_df = clusters_df.select(*points_df.columns, "point_role", "cluster.*")
    assert_same_rows(flattened_df, reference_dbscan(sorted(points), 200, 8))
