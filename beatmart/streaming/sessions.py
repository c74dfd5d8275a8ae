"""Sessionization of police searches by street."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from beatmart.functions.periods import interval, month_label
from beatmart.operators.columns import select_non_null
from beatmart.operators.joins import materialize_with_stats
from beatmart.operators.sessions import merge_intervals
from beatmart.plans.staging import is_arrest, type_searches, unpack_location
from beatmart.storage.merge_table import WITHDRAWN, MergeTable
from beatmart.storage.scratch import materialize
from beatmart.streaming.running import run_available_batches

_STREET_KEY = ["force_name", "street_id"]


def _get_mergeable_sessions(
    stored_df: DataFrame, incoming_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored sessions that incoming sessions on the same street may extend or merge."""
    bounds_df = incoming_df.groupBy(_STREET_KEY).agg(
        (F.min("first_search") - interval(gap)).alias("since"),
        (F.max("last_search") + interval(gap)).alias("until"),
    )
    materialized_bounds = materialize_with_stats(
        bounds_df, earliest=F.min("since").cast("string")
    )
    session_start = col("first_search")
    session_end = col("last_search")
    # Filtering on the global lower bound lets the scan skip files from older months.
    return (
        stored_df.where(
            session_end
            >= lit(materialized_bounds.aggregates["earliest"]).cast("timestamp_ntz")
        )
        .join(materialized_bounds.for_join(), _STREET_KEY)
        .where((session_end >= col("since")) & (session_start <= col("until")))
        .select(incoming_df.columns)
    )


def street_sessions(
    raw_searches_df: DataFrame, target: str, gap: timedelta = timedelta(minutes=60)
) -> MergeTable:
    """Sessionize streamed searches by force and street, splitting when inactivity exceeds ``gap``.

    Spark's session windows require a watermark, which would drop late rows. Instead, stored
    sessions act as state: a late search extends one or merges two, and the superseded sessions
    are deleted. Partitioning by force and month limits rewrites to the affected partitions.
    """
    searches_df = unpack_location(type_searches(raw_searches_df))
    search_intervals_df = select_non_null(
        searches_df, [*_STREET_KEY, "search_date"], "outcome"
    ).select(
        *_STREET_KEY,
        col("search_date").alias("first_search"),
        col("search_date").alias("last_search"),
        lit(1).cast("long").alias("searches"),
        is_arrest().eqNullSafe(True).cast("long").alias("arrests"),
    )
    table = MergeTable(
        raw_searches_df.sparkSession,
        f"{target}/sessions",
        search_intervals_df.schema,
        keys=[*_STREET_KEY, "first_search"],
        part=concat_ws("-", "force_name", month_label("first_search")),
    )

    def merge_sessions(intervals_df: DataFrame) -> DataFrame:
        sum_columns = ["searches", "arrests"]
        return merge_intervals(
            intervals_df, _STREET_KEY, "first_search", "last_search", gap, sum_columns
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.is_new():
            table.upsert(batch_id, merge_sessions(batch_df))
            return
        incoming_df = materialize(merge_sessions(batch_df))
        affected_df = materialize(
            _get_mergeable_sessions(table.read(), incoming_df, gap)
        )
        merged_df = merge_sessions(incoming_df.union(affected_df)).withColumn(
            WITHDRAWN, lit(False)
        )
        table.upsert(
            batch_id, merged_df.union(affected_df.withColumn(WITHDRAWN, lit(True)))
        )

    run_available_batches(search_intervals_df, target, process_batch)
    return table
