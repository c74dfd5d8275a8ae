"""Deduplicate units (force-months) that were loaded more than once.

Records of people searched together can match in every column, so duplicate rows do not imply a
replay. Whole loads are compared instead, where a load is a unit's rows with the same ``loaded_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from beatmart.functions.names import column
from beatmart.operators.joins import materialize_with_stats
from beatmart.sources.tables import UNIT_KEY
from beatmart.storage.tables import write_table


def _summarize_unit_loads(searches: DataFrame) -> DataFrame:
    loads = (
        searches.where(col("force_name").isNotNull())
        .groupBy(*UNIT_KEY, "loaded_at")
        .count()
    )
    rows_kept = max_by("count", "loaded_at")
    return loads.groupBy(UNIT_KEY).agg(
        count("*").alias("loads"),
        F.max("loaded_at").alias("kept_loaded_at"),
        rows_kept.alias("rows_kept"),
        (F.sum("count") - rows_kept).alias("rows_removed"),
        (F.min("count") == F.max("count")).alias("same_size"),
    )


def _find_units_with_differing_loads(
    searches: DataFrame, units: DataFrame
) -> DataFrame:
    """Compare loads as multisets and return units where a row's count differs between loads."""
    data_columns = [column(name) for name in searches.columns if name != "loaded_at"]
    counts_match = (count("*") == col("_loads")) & (
        F.min("_copies") == F.max("_copies")
    )
    return (
        searches.join(units.select(*UNIT_KEY, col("loads").alias("_loads")), UNIT_KEY)
        .groupBy(*data_columns, "_loads", "loaded_at")
        .agg(count("*").alias("_copies"))
        .groupBy(*data_columns, "_loads")
        .agg(counts_match.alias("_even"))
        .where(~col("_even"))
        .select(*UNIT_KEY, lit(True).alias("differs"))
        .distinct()
    )


def remove_replayed_loads(searches: DataFrame, target: str) -> DataFrame:
    """Write the raw searches with only each unit's latest load, and return a per-unit report.

    ``identical`` indicates whether a unit's loads were exact replays. Only loads with equal row
    counts need a row-level comparison. Rows with a null force belong to no unit and are kept.
    """
    unit_stats = materialize_with_stats(_summarize_unit_loads(searches))
    replayed_units = unit_stats.for_join(unit_stats.frame.where(col("loads") > 1))
    latest_loads = replayed_units.select(
        *UNIT_KEY, col("kept_loaded_at").alias("_latest")
    )
    deduplicated = searches.join(latest_loads, UNIT_KEY, "left").where(
        col("_latest").isNull() | (col("loaded_at") == col("_latest"))
    )
    write_table(
        deduplicated.select([column(name) for name in searches.columns]), target
    )

    differing_units = _find_units_with_differing_loads(
        searches, replayed_units.where("same_size")
    )
    is_identical = when(col("loads") > 1, col("same_size") & col("differs").isNull())
    report = unit_stats.frame.join(differing_units, UNIT_KEY, "left").withColumn(
        "identical", is_identical
    )
    return report.drop("same_size", "differs")
