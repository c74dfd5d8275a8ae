"""Test the staging views, the marts and their persistence using handwritten cases."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from beatmart.plans import incremental, queries, stable_ids, warehouse
from beatmart.plans.changes import compare_builds
from beatmart.plans.dimensions import dimension_tables
from beatmart.plans.models import Models
from beatmart.quality.completeness import quarantine_searches
from beatmart.sources.tables import SCHEMAS, DataFolder
from beatmart.storage.files import MetadataLog
from tests.builders import area, box, frame, location, make_search, write_folder
from tests.support import Stop, assert_same_rows, sorted_rows, sql_rows, stop, wkt_rings

SQUARES = [area(1, "west", box(0, 0, 1, 1)), area(2, "east", box(1, 0, 2, 1))]


def make_models(spark, searches, boundaries=SQUARES) -> Models:
    rows = {"searches_raw": searches, "lsoa_raw": boundaries}
    return Models(
        spark, {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    )


def test_fact_includes_only_person_searches_strictly_inside_an_area(spark):
    included = [make_search(type="Person search")] * 2 + [
        make_search(location=location(1.5, 0.5))
    ]
    excluded = [
        make_search(location=location(*point))
        for point in [(1, 0.5), (1, 1), (0.5, 0), (5, 5)]
    ]
    excluded += [
        make_search(location=None),
        make_search(involved_person=None),
        make_search(involved_person="no"),
    ]
    excluded += [make_search(officer_defined_ethnicity=None)]
    fact_df = make_models(spark, included + excluded).fact_stop_search()
    expected = [("west", 0.5, 0.5, False)] * 2 + [("east", 1.5, 0.5, None)]
    assert_same_rows(
        fact_df.select("lsoa_code", "location_point.*", "vehicle_in_search"), expected
    )


def test_dimension_ids_follow_code_point_order(either_spark):
    labels = [("a", "Arrest"), ("B", " Arrest"), (None, " "), ("😀", ""), ("～", None)]
    searches = [
        make_search(force_name=force, outcome=outcome) for force, outcome in labels
    ]
    searches += [
        make_search(force_name="a", self_defined_ethnicity=f"{n:02d}")
        for n in range(20)
    ]
    tables = dimension_tables(make_models(either_spark, searches).members)
    assert tables["forces_dim"].collect() == [
        ("B", 1),
        ("a", 2),
        ("～", 3),
        ("😀", 4),
        (None, 5),
    ]
    assert tables["outcome_dim"].collect() == [(" Arrest", 1), ("Arrest", 2)]
    groups = (
        ["White"] * 4
        + ["Other"] * 3
        + ["Mixed"] * 4
        + ["Black"] * 3
        + ["Asian"] * 5
        + [None]
    )
    expected = [
        (f"{20 - sde_id:02d}", sde_id, group)
        for sde_id, group in enumerate(groups, start=1)
    ]
    assert (
        tables["sde_dim_ss"].collect() == tables["sde_dim_demo"].collect() == expected
    )


# The malformed values are synthetic.
@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("datetime", "2025-02-30T00:00:00Z"),
        ("involved_person", "maybe"),
        ("location", location("n/a", 1)),
        ("outcome_object", '{"name": '),
    ],
)
def test_strict_staging_fails_on_malformed_search(spark, column, value):
    models = make_models(spark, [make_search(), make_search(**{column: value})])
    assert len(models.stg_stop_search().collect()) == 2
    with pytest.raises(SparkRuntimeException, match=f"Unreadable {column}"):
        models.stg_stop_search(strict=True).collect()


def test_strict_staging_fails_on_malformed_wkt_but_allows_null(spark):
    boundaries = [*SQUARES, {"fid": 3}]
    assert len(make_models(spark, [], boundaries).stg_lsoa(strict=True).collect()) == 3
    truncated = {"fid": 4, "geometry_wkt": "POLYGON ((0 0, 0 1"}
    with pytest.raises(SparkRuntimeException, match="Unreadable geometry_wkt"):
        make_models(spark, [], [truncated]).stg_lsoa(strict=True).collect()


def test_valid_and_quarantined_rows_together_equal_input(spark, awkward_data, tmp_path):
    raw_df = DataFolder(spark, awkward_data)["searches_raw"]
    for _ in range(2):
        valid_df, quarantined_df = quarantine_searches(raw_df, str(tmp_path))
    assert_same_rows(valid_df.unionByName(quarantined_df.drop("bad_columns")), raw_df)
    assert (
        Models(spark, {"searches_raw": valid_df}).stg_stop_search(strict=True).collect()
    )


def test_stored_geometries_preserve_all_coordinates(spark, any_data):
    def parse_boundary(code, name, wkt) -> tuple:
        rings = wkt and wkt_rings(wkt)
        return code, name, wkt and (wkt.split()[0], wkt.count("("), rings)

    expected = [
        parse_boundary(
            row["lsoa_code"], row["lsoa_name"], row["kind"] and row["geometry_wkt"]
        )
        + (row["parts"] and sum(map(len, row["parts"])),)
        for row in sql_rows("boundary_rows", any_data)
    ]
    stored_rows = sorted_rows(queries.fact_lsoa(spark, any_data))
    assert_same_rows(
        [parse_boundary(*row[:3]) + row[3:] for row in stored_rows], expected
    )


def test_other_sessions_see_current_build_until_next_commits(
    spark, tmp_path, monkeypatch
):
    def write_sources(*forces: str) -> DataFolder:
        searches = [make_search(force_name=force) for force in forces]
        return DataFolder(
            spark, write_folder(tmp_path, searches_raw=searches, lsoa_raw=SQUARES)
        )

    marts = warehouse.Warehouse(spark, str(tmp_path / "marts"))
    other_session = spark.newSession()
    folder = write_sources("north")
    marts.build(Models(spark, folder))
    marts.register("policing", folder.in_sql())
    forces_sql = (
        "SELECT force_name, force_id "
        "FROM policing.fact_stop_search JOIN policing.forces_dim USING (force_id)"
    )

    models = Models(spark, write_sources("north", "first"))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(MetadataLog, "add", stop)
        marts.build(models)
    assert_same_rows(other_session.sql(forces_sql), [("north", 1)])
    assert other_session.table("policing.stg_stop_search").count() == 2

    marts.build(models)
    assert_same_rows(other_session.sql(forces_sql), [("first", 1), ("north", 2)])


def test_catalog_registers_models_and_profiles_columns(spark, awkward_data, tmp_path):
    catalog_df = queries.warehouse_catalog(spark, awkward_data, str(tmp_path), "shared")
    views = Models.from_folder(spark, awkward_data).staging_views()
    expected, other_session = [], spark.newSession()
    for name, model in (
        views | warehouse.Warehouse(spark, str(tmp_path)).tables()
    ).items():
        table, kind = model.toArrow(), "view" if name in views else "table"
        if name in views:
            assert_same_rows(other_session.table(f"shared.{name}"), table)
        expected += [
            (
                name,
                column,
                kind,
                len(values),
                values.count(None),
                len(set(values) - {None}),
            )
            for column, values in table.to_pydict().items()
            if column not in ("location_point", "lsoa_polygon")
        ]
    assert_same_rows(
        catalog_df.where("description != ''").drop("description"), expected
    )


def test_fact_diff_ignores_renumbered_surrogate_keys(spark):
    def build_marts(*forces: str) -> dict:
        return make_models(
            spark, [make_search(force_name=name) for name in forces]
        ).search_marts()

    changes_df = compare_builds(
        build_marts("b", "b", "c"), build_marts("a", "b", "b", "b")
    )
    expected = [("fact_stop_search", 3, 4, 2, 1, 2), ("forces_dim", 2, 2, 0, 2, 2)]
    assert_same_rows(changes_df.where("removed + added > 0"), expected)


def test_refresh_applies_late_rows_older_loads_and_replaced_partitions(spark, tmp_path):
    def make_load(force: str, day: int, outcome: str = "Arrest") -> list[dict]:
        return [
            make_search(
                force_name=force, loaded_at=datetime(2024, 5, day), outcome=outcome
            )
        ]

    table = incremental.IncrementalFact(spark, str(tmp_path))
    areas = make_models(spark, []).areas
    initial_rows = make_load("a", 5, "Advice") + make_load("b", 5) + make_load("c", 5)
    # Append a late row of an existing load and an older load; then a revision removes a label.
    extended_rows = initial_rows + make_load("b", 5) + make_load("c", 1)
    revised_rows = make_load("a", 9) + extended_rows[1:]
    for rows in (initial_rows, extended_rows, revised_rows):
        table.refresh(frame(spark, "searches_raw", rows), areas)
        assert table.fact().count() == len(rows)
    full_build = make_models(spark, revised_rows)
    assert_same_rows(table.fact().drop("step"), full_build.fact_stop_search())
    assert_same_rows(table.members(), full_build.members.frame)
    expected_steps = [(1, 3), (2, 2), (2, 2), (3, 1), (3, 2)]
    assert_same_rows(table.fact().select("force_id", "step"), expected_steps)


def test_incremental_refresh_matches_full_rebuild_after_failure(
    spark, tmp_path, monkeypatch
):
    # The second force sorts after the first, so no IDs change; the third renumbers both.
    loads = [
        make_search(force_name=force, loaded_at=datetime(2024, 5, day))
        for day, force in enumerate(["middle", "west", "east"], start=1)
    ]
    table = incremental.IncrementalFact(spark, str(tmp_path))
    full_build = make_models(spark, loads)
    for count in (1, 2):
        assert (
            table.refresh(frame(spark, "searches_raw", loads[:count]), full_build.areas)
            == count
        )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(MetadataLog, "add", stop)
        table.refresh(full_build.raw["searches_raw"], full_build.areas)
    assert_same_rows(table.fact().select("step", "force_id"), [(1, 1), (2, 2)])

    for _ in range(2):
        assert table.refresh(full_build.raw["searches_raw"], full_build.areas) == 3
    assert_same_rows(table.fact().select("step", "force_id"), [(1, 2), (2, 3), (3, 1)])
    assert_same_rows(table.fact().drop("step"), full_build.fact_stop_search())
    assert_same_rows(table.members(), full_build.members.frame)


def test_merge_dimension_labels_is_idempotent(spark, tmp_path):
    members = make_models(spark, [make_search()]).members
    warehouse.write_tables(spark, dimension_tables(members), str(tmp_path))
    incoming_df = frame(spark, "searches_raw", [make_search(force_name="first")])
    for is_new in (True, False):
        report = stable_ids.merge_dimension_labels(str(tmp_path), incoming_df)
        forces_df = report.where("dimension = 'forces_dim'").drop("dimension")
        expected = [("north", 1, False, 2, True), ("first", 2, is_new, 1, not is_new)]
        assert_same_rows(forces_df, expected)
