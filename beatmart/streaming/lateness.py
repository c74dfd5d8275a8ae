"""Detection of late-arriving searches against each force's event-time high-water mark."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, year

from beatmart.functions.periods import interval
from beatmart.operators.joins import materialize_with_stats
from beatmart.plans.staging import type_searches
from beatmart.storage.merge_table import MergeTable
from beatmart.storage.raw_table import RawTable
from beatmart.streaming.running import MICRO_BATCH, run_available_batches, add_batch_id

_LOAD_KEY = ["force_name", "loaded_at"]


def _get_affected_loads(incoming_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Return loads with new searches or a changed high-water mark, given as ``seen_until``."""
    incoming_loads_df = incoming_df.groupBy(_LOAD_KEY).agg(
        F.max("search_date").alias("latest_search"), lit(True).alias("has_news")
    )
    force_window = Window.partitionBy("force_name").orderBy("loaded_at")
    prior_loads_window = force_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        incoming_loads_df.unionByName(report_df, allowMissingColumns=True)
        .groupBy(_LOAD_KEY)
        .agg(
            F.max("latest_search").alias("latest_search"),
            F.max("seen_until").alias("as_reported"),
            bool_or("has_news").alias("has_news"),
        )
        .withColumn("seen_until", F.max("latest_search").over(prior_loads_window))
        .where(col("has_news") | ~col("seen_until").eqNullSafe(col("as_reported")))
        .select(*_LOAD_KEY, "seen_until")
    )


def _count_late_searches(
    search_times_df: DataFrame, loads_df: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Compute report rows for the given loads from the full history of search timestamps."""
    materialized_loads = materialize_with_stats(
        loads_df, first_load=F.min("loaded_at").cast("string")
    )
    min_loaded_at = lit(materialized_loads.aggregates["first_load"]).cast(
        "timestamp_ntz"
    )
    event_time = col("search_date")
    is_late = event_time < col("seen_until") - interval(allowed_lateness)
    return (
        search_times_df.where(col("loaded_at") >= min_loaded_at)
        .join(materialized_loads.for_join(), _LOAD_KEY)
        .groupBy(*_LOAD_KEY, "seen_until")
        .agg(
            count("*").alias("searches"),
            count_if(event_time.isNull()).alias("undated"),
            count_if(is_late).alias("late_searches"),
            F.min(when(is_late, event_time)).alias("oldest_late"),
            F.max(event_time).alias("latest_search"),
        )
    )


def late_searches(
    raw_searches_df: DataFrame,
    target: str,
    allowed_lateness: timedelta = timedelta(days=31),
) -> MergeTable:
    """Report searches more than ``allowed_lateness`` behind the high-water mark, per load.

    A load's high-water mark, ``seen_until``, is the latest search time in that force's earlier
    loads. Search timestamps are retained for every load so that an out-of-order load can advance
    the high-water mark of later loads and trigger a recount.
    """
    spark = raw_searches_df.sparkSession
    search_times_table = RawTable(
        spark, f"{target}/search_times", [MICRO_BATCH], clustered=False
    )
    report_table = MergeTable(
        spark,
        f"{target}/loads",
        "force_name string, loaded_at timestamp_ntz, searches long, undated long, "
        "seen_until timestamp_ntz, late_searches long, oldest_late timestamp_ntz, "
        "latest_search timestamp_ntz",
        keys=_LOAD_KEY,
        part=year("loaded_at"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        search_times_table.replace_partitions(add_batch_id(batch_df, batch_id))
        loads_df = _get_affected_loads(
            search_times_table.read_written(micro_batch=batch_id), report_table.read()
        )
        report_table.upsert(
            batch_id,
            _count_late_searches(search_times_table.read(), loads_df, allowed_lateness),
        )

    valid_df = type_searches(raw_searches_df).where(col("force_name").isNotNull())
    run_available_batches(
        valid_df.select(*_LOAD_KEY, "search_date"), target, process_batch
    )
    return report_table
