"""Test that a build extracts search locations and dimension labels in a single scan."""

import pytest
from pyspark.sql.functions import udf

from beatmart.plans.dimensions import dimension_tables
from beatmart.plans.facts import fact_places, search_fact
from beatmart.plans.models import Models
from tests.builders import area, box, frame, location, make_search
from tests.support import assert_same_rows

# These searches, including the corrupted location, are synthetic test data.
SEARCHES = [
    *[make_search(outcome="Arrest", self_defined_ethnicity="Irish")] * 2,
    make_search(
        location=location(1.5, 0.5), outcome=" ", legislation=location(0.5, 0.5)
    ),
    make_search(location=None, object_of_search="Without a place"),
    make_search(location='{"latitude": ', legislation=""),
    make_search(
        involved_person="false", force_name="east", object_of_search="Without a person"
    ),
    make_search(officer_defined_ethnicity=None, force_name="without-other-labels"),
]


def raw_tables(spark, searches) -> dict:
    areas = [area(1, "west", box(0, 0, 1, 1)), *[area(2, "east", box(1, 0, 2, 1))] * 2]
    return {
        "searches_raw": frame(spark, "searches_raw", searches),
        "lsoa_raw": frame(spark, "lsoa_raw", areas),
    }


def test_searches_are_scanned_once_before_fact_table_is_written(spark):
    raw = raw_tables(spark, SEARCHES)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read() -> bool:
        rows_read.add(1)
        return True

    instrumented_df = raw["searches_raw"].where(count_read.asNondeterministic()())
    Models(spark, raw | {"searches_raw": instrumented_df}).search_marts()
    assert rows_read.value == len(SEARCHES)


@pytest.mark.parametrize(
    "searches", [SEARCHES, [*SEARCHES, make_search(force_name=None)], []]
)
def test_single_scan_builds_same_marts_as_separate_scans(spark, searches):
    raw = raw_tables(spark, searches)
    baseline = Models(spark, raw)
    fact = search_fact(
        baseline.searches,
        fact_places(baseline.searches),
        baseline.areas,
        baseline.members,
    )
    marts = Models(spark, raw).search_marts()
    for name, expected in {
        "fact_stop_search": fact,
        **dimension_tables(baseline.members),
    }.items():
        assert_same_rows(marts[name], expected)
