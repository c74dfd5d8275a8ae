"""Invariant tests for geographic queries that have no SQL equivalent."""

import json
import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from beatmart.geography import queries, shapes, zones
from beatmart.plans.models import Models
from beatmart.reports.ethnicity import BAND_POPULATION_COLUMNS
from tests.builders import area, box, frame, write_folder
from tests.support import sorted_rows, sql_rows, wkt_rings

TOLERANCE = 0.0002


def read_polygons(data_dir: str) -> list[dict]:
    return [row for row in sql_rows("boundary_rows", data_dir) if row["rings"]]


def distance(point, start, end) -> float:
    offset = complex(*point) - complex(*start)
    segment = complex(*end) - complex(*start)
    fraction = min(max((offset / segment).real, 0), 1) if segment else 0
    return abs(offset - fraction * segment)


def count_douglas_peucker_vertices(line) -> int:
    """Count the interior vertices retained by Douglas-Peucker simplification."""
    errors = [distance(point, line[0], line[-1]) for point in line]
    if max(errors) <= TOLERANCE:
        return 0
    split = errors.index(max(errors))
    return (
        count_douglas_peucker_vertices(line[: split + 1])
        + 1
        + count_douglas_peucker_vertices(line[split:])
    )


def test_simplification_respects_tolerance_and_shared_borders(spark, any_data):
    rings = {
        (row["fid"], index): list(map(tuple, ring))
        for row in read_polygons(any_data)
        for index, ring in enumerate(row["rings"])
    }
    actual = {
        row[:2]: row[2:]
        for row in sorted_rows(queries.simplify_boundaries(spark, any_data))
    }
    assert actual.keys() == rings.keys()

    retained, rings_by_segment = {}, defaultdict(set)
    for key, (before, after, text) in actual.items():
        ring, (simplified,) = rings[key], wkt_rings(text)
        assert (before, after) == (len(ring), len(simplified)) and simplified[
            0
        ] == simplified[-1]
        doubled_ring = iter(ring * 2)
        assert all(vertex in doubled_ring for vertex in simplified)
        retained[key] = set(simplified)
        assert len(retained[key]) >= min(3, len(set(ring)))
        for vertex in set(ring) - retained[key]:
            assert (
                min(distance(vertex, *edge) for edge in pairwise(simplified))
                <= TOLERANCE + 1e-12
            )
        for segment in pairwise(ring):
            rings_by_segment[frozenset(segment)].add(key)

    shared_vertices = defaultdict(list)
    for segment, keys in rings_by_segment.items():
        for pair in combinations(sorted(keys), 2):
            shared_vertices[pair] += segment
    for (left, right), vertices in shared_vertices.items():
        endpoints = {vertex for vertex in vertices if vertices.count(vertex) == 1}
        assert (
            endpoints
            <= retained[left] & set(vertices)
            == retained[right] & set(vertices)
        )
    baseline_count = sum(
        count_douglas_peucker_vertices(ring) + 2 for ring in rings.values()
    )
    assert sum(after for _, after, _ in actual.values()) <= 2 * baseline_count


def test_simplifies_isolated_ring_with_many_vertices(spark):
    angles = np.linspace(0, 2 * math.pi, 60_000, endpoint=False)
    vertices = list(zip(np.cos(angles).tolist(), np.sin(angles).tolist()))
    raw_df = frame(spark, "lsoa_raw", [area(1, "A", vertices + vertices[:1])])
    (ring,) = shapes.simplify_boundaries(raw_df).collect()
    assert ring.vertices_before == 60_001 and 150 < ring.vertices_after < 400


def points_in_polygons(polygons, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the points inside any polygon, using the even-odd rule."""
    result = np.zeros(x.shape, bool)
    for rings in polygons:
        inside = np.zeros(x.shape, bool)
        for (x1, y1), (x2, y2) in (edge for ring in rings for edge in pairwise(ring)):
            side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            inside ^= ((y1 > y) != (y2 > y)) & (side * (y2 - y1) > 0)
        result |= inside
    return result


def test_smoothed_rates_match_exact_solution(spark, any_data):
    rates = {
        row["lsoa_code"]: row["rate"] for row in sql_rows("area_profile", any_data)
    }
    codes = sorted(code for code, rate in rates.items() if rate is not None)
    adjacency = np.zeros((len(codes), len(codes)))
    for row in sql_rows("area_adjacency", any_data):
        if {row["lsoa_code"], row["neighbour_code"]} <= set(codes):
            adjacency[
                codes.index(row["lsoa_code"]), codes.index(row["neighbour_code"])
            ] = 1
    adjacency += adjacency.T
    degrees = adjacency.sum(axis=1)
    weights = (adjacency + np.diag(degrees == 0)) / np.maximum(degrees, 1)[:, None]
    exact = np.linalg.solve(
        2 * np.eye(len(codes)) - weights, [rates[code] for code in codes]
    )

    actual = (
        queries.smoothed_area_rates(spark, any_data).toPandas().sort_values("lsoa_code")
    )
    assert list(actual.lsoa_code) == codes and list(actual.neighbours) == list(degrees)
    np.testing.assert_allclose(actual.smoothed_rate, exact, rtol=0, atol=1e-6)


def test_zones_are_connected_and_meet_minimum_population_where_possible(
    spark, awkward_data
):
    session = spark.newSession()
    session.conf.set("spark.beatmart.edgesPerTask", "3")
    assignments = zones.reporting_zones(
        Models.from_folder(session, awkward_data)
    ).collect()
    areas = {row["lsoa_code"] for row in sql_rows("area_profile", awkward_data)}
    assert sorted(row.lsoa_code for row in assignments) == sorted(areas)
    areas_by_zone = defaultdict(set)
    neighbours = defaultdict(set)
    for row in assignments:
        areas_by_zone[row.zone_code].add(row.lsoa_code)
    for row in sql_rows("area_adjacency", awkward_data):
        neighbours[row["lsoa_code"]].add(row["neighbour_code"])
        neighbours[row["neighbour_code"]].add(row["lsoa_code"])
    census = [
        row for row in sql_rows("fact_demographics", awkward_data) if row["sde_id"]
    ]
    assert 1 < len(areas_by_zone) < len(areas)

    for zone in assignments:
        members, reachable = areas_by_zone[zone.zone_code], {zone.zone_code}
        for _ in members:
            reachable |= {
                code for member in reachable & members for code in neighbours[member]
            }
        assert members <= reachable and zone.zone_areas == len(members)
        assert zone.population == sum(
            row["pop_count"] for row in census if row["lsoa_code"] in members
        )
        assert zone.meets_minimum == all(
            zone[band] >= 100 for band in BAND_POPULATION_COLUMNS
        )
        assert zone.meets_minimum or zone.population >= 50_000 or reachable == members


def test_geojson_assigns_holes_to_shells_and_sets_winding_order(spark, tmp_path):
    shell, hole, inner_shell, inner_hole = (box(n, n, 9 - n, 9 - n) for n in range(4))
    disjoint = box(20, 0, 21, 1)
    boundaries = [
        area(1, "A", inner_hole, shell[::-1], disjoint, inner_shell, hole),
        area(2, "A", disjoint),
    ]
    folder = write_folder(tmp_path / "data", lsoa_raw=boundaries)
    target = tmp_path / "export"
    for _ in range(2):
        queries.export_area_geojson(spark, folder, str(target))
    (line,) = [
        line for file in target.glob("part-*") for line in file.read_text().splitlines()
    ]

    null_properties = dict.fromkeys(["lsoa_name", "rate", "imd_decile"])
    polygons = [[shell[::-1], hole], [disjoint[::-1]], [inner_shell[::-1], inner_hole]]
    assert json.loads(line) == {
        "type": "Feature",
        "properties": {"lsoa_code": "A", "searches": 0} | null_properties,
        "geometry": {
            "type": "MultiPolygon",
            "coordinates": json.loads(json.dumps(polygons)),
        },
    }


def test_territory_outlines_consist_of_segments_with_odd_counts(spark, any_data):
    def count_segments(rings) -> Counter:
        pairs = (
            frozenset(map(tuple, pair)) for ring in rings for pair in pairwise(ring)
        )
        return Counter(pair for pair in pairs if len(pair) == 2)

    def haversine_m(segment) -> float:
        (x1, y1), (x2, y2) = np.radians(list(segment))
        hav = (
            np.sin((y2 - y1) / 2) ** 2
            + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
        )
        return 2 * 6_371_000 * np.arcsin(np.sqrt(hav))

    by_fid = sorted(read_polygons(any_data), key=lambda row: -row["fid"])
    area_rings = {row["lsoa_code"]: row["rings"] for row in by_fid}
    force_areas = defaultdict(set)
    for row in sql_rows("force_area_counts", any_data):
        force_areas[row["home_force"]].add(row["lsoa_code"])

    actual = queries.force_territory_outlines(spark, any_data).collect()
    assert {row.force_name: row.areas for row in actual} == {
        f: len(codes) for f, codes in force_areas.items()
    }
    for row in actual:
        counts = count_segments(
            r for code in force_areas[row.force_name] for r in area_rings.get(code, [])
        )
        outline = Counter(segment for segment, count in counts.items() if count % 2)
        rings = wkt_rings(row.outline_wkt or "")
        assert count_segments(rings) == outline and row.outline_segments == len(outline)
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 for ring in rings
        )
        assert row.outline_m == pytest.approx(sum(map(haversine_m, outline)))
