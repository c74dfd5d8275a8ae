"""Tests that the dashboard cube is built with bounded partition sizes."""

import re

from beatmart.plans.models import Models
from beatmart.reports.dashboard import dashboard_cube
from beatmart.sql import equivalent_sql
from tests.builders import area, box, location, make_search, write_folder
from tests.support import assert_same_rows, run_sql


def test_partition_count_follows_searches_per_task(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        lsoa_raw=[area(n, f"A{n}", box(n, 0, n + 1, 1)) for n in range(20)],
        searches_raw=[
            make_search(
                location=location(n % 20 + 0.5, 0.5), force_name=["a", "b", None][n % 3]
            )
            for n in range(65)
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.beatmart.cubeSearchesPerTask", "5")
    cube = dashboard_cube(Models.from_folder(session, folder))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(lsoa_code#\d+, 13\), REPARTITION_BY_NUM", plan)
    assert_same_rows(cube, run_sql(equivalent_sql("dashboard_cube"), folder))


def test_label_columns_are_not_shuffled(spark, tmp_path, capsys):
    areas = [area(1, "A", box(0, 0, 1, 1))]
    folder = write_folder(tmp_path, lsoa_raw=areas, searches_raw=[make_search()])
    dashboard_cube(Models.from_folder(spark, folder)).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert len(exchanges) == 3
    assert not re.search("force_name#|broad_sde#|search_object#", "".join(exchanges))


def test_cube_matches_sql_with_null_labels_empty_labels_and_duplicates(
    either_spark, tmp_path
):
    searches = [
        make_search(
            location=[location(0.5, 0.5), location(1.5, 0.5), location(2.5, 0.5), None][
                n % 4
            ],
            force_name=["a", "", None][n % 3],
            object_of_search=["a", "Drugs", "", " ", None][n % 5],
            self_defined_ethnicity=[*"abcdef", None][n % 7],
            datetime=None if n % 11 == 0 else f"2024-{n % 11:02d}-01T12:00:00",
            outcome="Arrest" if n % 13 < 4 else None,
        )
        for n in range(150)
    ]
    searches += [
        *searches[:20],
        make_search(force_name="without-facts", involved_person="false"),
    ]
    areas = [
        area(n, code, box(n, 0, n + 1, 1)) for n, code in enumerate(["A", "B", None])
    ]
    folder = write_folder(tmp_path, lsoa_raw=[*areas, areas[0]], searches_raw=searches)
    cube = dashboard_cube(Models.from_folder(either_spark, folder))
    assert_same_rows(cube, run_sql(equivalent_sql("dashboard_cube"), folder))
