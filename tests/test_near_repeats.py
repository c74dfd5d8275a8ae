"""Tests that near-repeat counts need few shuffles and match a brute-force self-join."""

import random
import re
from datetime import datetime, timedelta

import pytest

from beatmart.geography import near_repeats
from beatmart.geography.queries import near_repeat_searches
from beatmart.sql import equivalent_sql
from beatmart.storage.scratch import materialize
from tests.builders import location, make_search, write_folder
from tests.support import assert_same_rows, run_sql


def test_uses_five_shuffles_and_one_join_separate_from_aggregation(
    shuffling_spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(near_repeats, "materialize", capture_plan)
    capture_plan(
        near_repeat_searches(
            shuffling_spark, write_folder(tmp_path, searches_raw=[make_search()])
        )
    )
    assert "".join(plans).count("Exchange") == 5
    assert re.findall(r"\w+Join", "".join(plans)) == ["SortMergeJoin"]
    assert not any("Join" in plan and "Aggregate" in plan for plan in plans)


@pytest.mark.parametrize(("spots_per_side", "step"), [(5, 0.0004), (14, 0.0016)])
def test_matches_sql_with_ties_duplicates_nulls_and_exact_week_gaps(
    spark, tmp_path, spots_per_side, step
):
    rng = random.Random(7)

    def make_random_search() -> dict:
        lon, lat = (
            round(start + step * rng.randrange(spots_per_side), 6)
            for start in (0, 51.5)
        )
        offset = timedelta(hours=84 * rng.randrange(40), seconds=rng.randrange(2))
        return make_search(
            location=location(lon, lat),
            datetime=(datetime(2024, 1, 4) + offset).isoformat(),
            force_name=rng.choice(["north", "south", None]),
        )

    searches = [make_random_search() for _ in range(12 * spots_per_side**2)]
    # The malformed values are synthetic test data.
    edge_cases = [
        make_search(location=loc)
        for loc in (None, "{", location(0, 0), location(181, 5))
    ]
    edge_cases += [make_search(datetime=None), make_search(datetime="unknown")]
    folder = write_folder(tmp_path, searches_raw=searches + searches[::5] + edge_cases)
    expected = run_sql(equivalent_sql("near_repeat_searches"), folder)
    assert_same_rows(near_repeat_searches(spark, folder), expected)
