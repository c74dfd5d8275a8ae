"""Approximate aggregates using single-pass sketches with a fixed shuffle size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from beatmart.functions.periods import month_label, month_start, seconds_between
from beatmart.operators.columns import select_non_null
from beatmart.plans.staging import unpack_location

# 2^14 registers give a standard error of 0.8%, in at most 8 KB.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Tracking this many streets keeps each street's count error below 0.1% of the row count.
_MAX_TRACKED_STREETS = 3000
_MIN_FREQUENT_SHARE = 0.0075


def street_sketches(searches: DataFrame) -> DataFrame:
    """Compute exact ``searches`` and a HyperLogLog ``sketch`` of street IDs per force and month."""
    return (
        select_non_null(
            unpack_location(searches), ["force_name", "street_id", "search_date"]
        )
        .groupBy("force_name", month_start("search_date").alias("search_month"))
        .agg(
            count("*").alias("searches"),
            hll_sketch_agg("street_id", _HLL_PRECISION).alias("sketch"),
        )
        .withColumn("search_month", month_label("search_month"))
    )


def estimate_distinct_streets(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``streets`` over a cube of force and month; rolled-up keys are null."""
    return sketches.cube("force_name", "search_month").agg(
        F.sum("searches").alias("searches"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("streets"),
    )


def reporting_lag(
    searches: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the days between a search and its ingestion, by force."""
    lag_days = (
        seconds_between(col("search_date"), col("loaded_at")).cast("double") / 86_400
    )
    estimates = percentile_approx(
        lag_days, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    lag_by_force = (
        select_non_null(searches, ["search_date"], "force_name", "loaded_at")
        .groupBy("force_name")
        .agg(count("*").alias("searches"), estimates.alias("lag_days"))
    )
    percentile_rows = inline(
        arrays_zip(lit(list(percentiles)).alias("percentile_point"), "lag_days")
    )
    return lag_by_force.select("force_name", "searches", percentile_rows).select(
        "force_name", "percentile_point", "searches", "lag_days"
    )


def frequent_streets(searches: DataFrame) -> DataFrame:
    """Return each force's most frequent streets (heavy hitters) with estimated search counts.

    Includes every street with at least 1% of the force's searches, and none with less than 0.5%.
    """
    k = int(2 / _MIN_FREQUENT_SHARE)
    top_streets = expr(f"approx_top_k(street_id, {k}, {_MAX_TRACKED_STREETS})")
    return (
        select_non_null(unpack_location(searches), ["force_name", "street_id"])
        .groupBy("force_name")
        .agg(top_streets.alias("leaders"), count("*").alias("force_searches"))
        .select(
            "force_name",
            inline("leaders").alias("street_id", "searches"),
            "force_searches",
        )
        .where(col("searches") >= _MIN_FREQUENT_SHARE * col("force_searches"))
    )
