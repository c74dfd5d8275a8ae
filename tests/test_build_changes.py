"""Test that comparing two builds uses a fixed number of shuffles regardless of the mart count."""

from beatmart.operators.columns import literal_frame
from beatmart.plans.changes import compare_builds
from beatmart.plans.dimensions import FACT_DIMENSIONS
from tests.support import assert_same_rows


def test_compare_builds_shares_shuffles_and_counts_changes_per_mart(spark):
    def make_marts(**rows: list[tuple]) -> dict:
        schemas = {
            dim.name: f"{dim.label} string, {dim.key} long" for dim in FACT_DIMENSIONS
        }
        schemas |= dict.fromkeys(
            ["fact_stop_search", "fact_imd", "fact_lsoa"], "code string"
        )
        return {
            name: literal_frame(spark, rows.get(name, []), schemas[name])
            for name in schemas
        }

    row, null_row = ("a",), (None,)
    before = make_marts(
        fact_stop_search=[row], fact_imd=[row, row, null_row], forces_dim=[(None, 1)]
    )
    after = make_marts(
        fact_imd=[row, null_row, null_row], fact_lsoa=[row], forces_dim=[(None, 1)]
    )
    changes = compare_builds(before, after)
    assert (
        changes._jdf.queryExecution().executedPlan().toString().count("Exchange") == 4
    )
    expected = dict.fromkeys(after, (0, 0, 0, 0, 0)) | {
        "fact_stop_search": (1, 0, 0, 1, 0),
        "fact_imd": (3, 3, 2, 1, 1),
        "fact_lsoa": (0, 1, 0, 0, 1),
        "forces_dim": (1, 1, 1, 0, 0),
    }
    assert_same_rows(changes, [(name, *counts) for name, counts in expected.items()])
