"""Load jobs exposed as queries over a data folder.

Each query runs its job end to end against the folder's recorded sources and returns the job's
output or report. With a ``target``, tables are persisted there and later calls resume from them.
Without one, they are written to a scratch folder as a dry run. In both cases the full job reports
are stored under ``reports``. A ``source`` overrides the recorded search service and supplies its
own police force list, retry policy and rate limit.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatmart.functions.geometry import vertex_count
from beatmart.functions.wkt import from_wkt
from beatmart.loads import replays
from beatmart.operators.columns import column_or_null
from beatmart.plans.changes import compare_builds
from beatmart.plans.models import Models
from beatmart.plans.staging import stage_imd
from beatmart.quality.completeness import column_fill
from beatmart.session import run_concurrently
from beatmart.sources import workbooks
from beatmart.sources.search_answers import ParsedResponses, fetch_statuses
from beatmart.sources.search_service import (
    RecordedSearchService,
    SearchResponses,
    SearchService,
)
from beatmart.sources.tables import RECORDED_ON, UNIT_KEY, DataFolder
from beatmart.storage.raw_table import RawTable
from beatmart.storage.scratch import scratch_folder
from beatmart.storage.tables import BlueGreenTable


def fetch_search_batches(
    spark: SparkSession, data_dir: str, source: SearchService | None = None
) -> DataFrame:
    """Report whether each requested force-month returned searches, was empty, or failed."""
    folder = DataFolder(spark, data_dir)
    requested_units = folder["search_fetches"].select(UNIT_KEY).distinct()
    return fetch_statuses(
        (source or RecordedSearchService(folder)).fetch(requested_units)
    )


def scan_search_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the service responses into string-typed search records with their force and month."""
    return ParsedResponses(
        SearchResponses.recorded_in(DataFolder(spark, data_dir))
    ).standard_rows()


def malformed_search_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed chunks that invalidated a fetch the service reported as successful."""
    return ParsedResponses(
        SearchResponses.recorded_in(DataFolder(spark, data_dir))
    ).malformed_chunks()


def evolve_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all responses to the raw searches; report new columns and per-column completeness."""
    folder = DataFolder(spark, data_dir)
    table = RawTable(spark, scratch_folder(spark, "searches"))
    raw_schema = folder["searches_raw"].drop("loaded_at").schema
    table.start_from(folder.path_of("searches_raw"), raw_schema)
    added_columns = table.append(
        ParsedResponses(SearchResponses.recorded_in(folder)).all_rows()
    )
    is_new = col("column_name").isin(added_columns).alias("added")
    return column_fill(table.read()).select(
        "column_name", is_new, "filled_rows", "null_rows"
    )


def remove_replayed_loads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep each unit's latest load; report what was removed and whether it was an exact replay."""
    raw_searches = DataFolder(spark, data_dir)["searches_raw"]
    return replays.remove_replayed_loads(
        raw_searches, target or scratch_folder(spark, "repaired")
    )


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable workbooks and their read errors."""
    return workbooks.get_read_errors(
        workbooks.scan_rows(DataFolder(spark, data_dir)["workbooks"])
    )
