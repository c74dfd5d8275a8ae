"""Tests that mart builds and comparisons shuffle narrow rows without losing information."""

import re
from datetime import datetime

from beatmart.operators.columns import pack_small_columns
from beatmart.plans.changes import _compare_mart
from tests.support import assert_same_rows

SCHEMA = "a string, b string, at timestamp_ntz, rings array<array<struct<lon: double>>>"


def test_comparison_does_not_shuffle_mart_columns(spark):
    df = spark.createDataFrame([("x", "y", None, None)], SCHEMA)
    plan = _compare_mart("mart", df, df)._jdf.queryExecution().executedPlan().toString()
    (shuffle_keys,) = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert re.fullmatch(r"_digest#\d+|_groupingexpression#\d+", shuffle_keys)


def test_comparison_detects_small_changes_but_ignores_sign_of_zero(spark):
    def make_df(*rows: dict):
        return spark.createDataFrame(list(rows), SCHEMA)

    changed_pairs = [
        ({"a": "x"}, {"b": "x"}),
        ({"a": ""}, {"a": None}),
        ({"a": "xy", "b": "z"}, {"a": "x", "b": "yz"}),
        ({"at": datetime(2024, 1, 1)}, {"at": datetime(2024, 1, 1, microsecond=1)}),
        ({"rings": [[(1.0,), (2.0,)]]}, {"rings": [[(1.0,)], [(2.0,)]]}),
        ({"rings": [[(0.3,)]]}, {"rings": [[(0.1 + 0.2,)]]}),
        ({"rings": [[None]]}, {"rings": [[(None,)]]}),
    ]
    before, after = zip(*changed_pairs)
    zero = {"rings": [[(0.0,)]]}
    neg_zero = {"rings": [[(-0.0,)]]}
    changes = _compare_mart(
        "mart", make_df(*before, zero, zero), make_df(*after, *[neg_zero] * 3)
    )
    assert_same_rows(changes, [("mart", 9, 10, 2)])


def test_packed_columns_round_trip_when_not_all_fit(spark):
    rows = [(0, True, 2**40, 2**40), (3, False, None, 1), (None, None, 0, None)]
    wide_df = spark.createDataFrame(
        rows, "small int, flag boolean, large long, other long"
    )
    max_values = {"small": 3, "flag": 1, "large": 2**40, "other": 2**40}
    packed_df, unpack_exprs = pack_small_columns(wide_df, max_values)
    restored_df = (
        packed_df.repartition(2).withColumns(unpack_exprs).select(wide_df.columns)
    )
    assert len(packed_df.columns) == 2 and restored_df.dtypes == wide_df.dtypes
    assert_same_rows(restored_df, rows)
