"""Tests comparing sketch estimates and samples with exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from beatmart.reports import estimates, queries
from tests.builders import read_rows
from tests.support import sorted_rows, sql_rows


def assert_frequent_streets(actual: list[tuple], exact: Counter) -> None:
    totals = Counter()
    for (force, _), searches in exact.items():
        totals[force] += searches
    for force, street, searches, force_searches in actual:
        assert force_searches == totals[force]
        assert exact[force, street] >= 0.005 * force_searches
        assert abs(searches - exact[force, street]) <= 0.002 * force_searches
    heavy_hitters = {
        key for key, searches in exact.items() if searches >= 0.01 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}


def test_approx_distinct_streets_is_within_five_percent(spark, any_data):
    streets = defaultdict(list)
    for row in sql_rows("stg_stop_search", any_data):
        if None not in (row["force_name"], row["street_id"], row["search_date"]):
            for group in product(
                [row["force_name"], None], [f"{row['search_date']:%Y-%m}", None]
            ):
                streets[group].append(row["street_id"])
    actual = {
        row[:2]: row[2:]
        for row in sorted_rows(queries.approx_distinct_streets(spark, any_data))
    }
    assert actual == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for group, ids in streets.items()
    }


def test_approx_frequent_streets_finds_heavy_hitters(spark, any_data):
    pairs = (
        (row["force_name"], row["street_id"])
        for row in sql_rows("stg_stop_search", any_data)
    )
    exact = Counter(pair for pair in pairs if None not in pair)
    assert_frequent_streets(
        sorted_rows(queries.approx_frequent_streets(spark, any_data)), exact
    )


def test_frequent_streets_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    street = (
        when(row_id % 100 == 0, 1).when(row_id < 4000, row_id % 9 + 2).otherwise(row_id)
    )
    searches = spark.range(0, 100_000, 1, 4).select(
        lit("north").alias("force_name"),
        street.alias("street"),
        format_string('{"street": {"id": %d}}', street).alias("location"),
    )
    exact = Counter(sorted_rows(searches.select("force_name", "street")))
    assert_frequent_streets(sorted_rows(estimates.frequent_streets(searches)), exact)


def test_lag_percentile_rank_error_is_within_half_a_point(spark, any_data):
    lags, one_second = defaultdict(list), 1 / 86_400
    for row in sql_rows("typed_searches", any_data):
        if row["search_date"]:
            lag = row["loaded_at"] - row["search_date"]
            lags[row["force_name"]].append(lag / timedelta(days=1))
    actual = sorted_rows(queries.approx_reporting_lag(spark, any_data))
    assert Counter(row[:2] for row in actual) == Counter(product(lags, (50, 90, 99)))
    for force, percentile, searches, lag_days in actual:
        force_lags = sorted(lags[force])
        assert searches == len(force_lags)
        assert (
            100 * bisect_right(force_lags, lag_days + one_second) / searches
            >= percentile - 0.5
        )
        assert (
            100 * bisect_left(force_lags, lag_days - one_second) / searches
            <= percentile + 0.5
        )


def test_audit_sample_is_exactly_sized_uniform_and_deterministic(spark, any_data):
    columns = [
        "force_name",
        "officer_defined_ethnicity",
        "batch_month",
        "datetime",
        "location",
    ]
    columns += ["object_of_search", "outcome"]
    rows = [
        tuple(row[name] for name in columns)
        for row in read_rows(any_data, "searches_raw")
    ]
    sizes = Counter(row[:2] for row in rows)
    sample_sizes = {stratum: math.ceil(size / 100) for stratum, size in sizes.items()}

    sample = sorted_rows(queries.audit_sample(spark, any_data))
    assert Counter(row[:5] for row in sample) == {
        (*stratum, sizes[stratum], n, sizes[stratum] / n): n
        for stratum, n in sample_sizes.items()
    }
    assert Counter(row[:2] + row[5:] for row in sample) <= Counter(rows)
    expected = Counter()
    by_month = Counter(row[5] for row in sample)
    for row in rows:
        expected[row[2]] += sample_sizes[row[:2]] / sizes[row[:2]]
    assert all(
        abs(by_month[month] - n) <= 5 + 5 * math.sqrt(n)
        for month, n in expected.items()
    )
    assert sorted_rows(queries.audit_sample(spark, any_data)) == sample
