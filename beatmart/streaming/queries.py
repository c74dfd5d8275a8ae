"""Entry points for running the streaming queries against a data folder.

Each query processes the available files, stops, and returns its result. Reusing a ``target``
resumes from its checkpoint; omitting it starts a new query in a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from beatmart.plans.staging import is_arrest
from beatmart.sources.tables import UNIT_KEY, DataFolder
from beatmart.storage.scratch import scratch_folder
from beatmart.streaming import counts, ingest, lateness, sessions


def _read_search_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).stream("searches_raw")


def _resolve_target(spark: SparkSession, target: str | None) -> str:
    return target or scratch_folder(spark, "stream")


def stream_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load unprocessed chunks and return chunk and row counts per fetch."""
    folder = DataFolder(spark, data_dir)
    loader = ingest.ChunkLoader(
        folder["search_fetches"], _resolve_target(spark, target)
    )
    loader.run(folder.stream("search_chunks"))
    return loader.report()


def stream_latest_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep only the latest load per force and month, and return its search and arrest counts."""
    table = ingest.keep_latest_loads(
        _read_search_stream(spark, data_dir), _resolve_target(spark, target)
    )
    grouped_by_load = table.read().groupBy(*UNIT_KEY, "loaded_at")
    return grouped_by_load.agg(
        count("*").alias("searches"), count_if(is_arrest()).alias("arrests")
    )


def stream_area_month_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain search and arrest counts by area and month."""
    folder = DataFolder(spark, data_dir)
    target = _resolve_target(spark, target)
    table = counts.area_month_counts(
        folder.stream("searches_raw"), folder["lsoa_raw"], target
    )
    return table.read()


def stream_daily_force_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain daily and trailing seven-day counts for each force."""
    return counts.daily_force_counts(
        _read_search_stream(spark, data_dir), _resolve_target(spark, target)
    ).read()


def stream_street_surges(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain alerts for weeks in which a street's search count surges above its baseline."""
    searches_df = _read_search_stream(spark, data_dir)
    return counts.street_surges(searches_df, _resolve_target(spark, target)).read()


def stream_street_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally sessionize searches by force and street."""
    searches_df = _read_search_stream(spark, data_dir)
    return sessions.street_sessions(searches_df, _resolve_target(spark, target)).read()


def stream_late_searches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report late-arriving searches per load, relative to the force's high-water mark."""
    report_table = lateness.late_searches(
        _read_search_stream(spark, data_dir), _resolve_target(spark, target)
    )
    return report_table.read().drop("latest_search")
