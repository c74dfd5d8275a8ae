"""Sources for the search service, which lists police forces and their monthly searches.

A load can call the live service, replay recorded responses, or read responses landed as files.
Each source returns the same two tables: ``fetches``, with one row per request attempt for a unit,
and ``chunks``, with the chunked response bodies of those attempts.
"""

import json
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit, split_part, url_decode

from beatmart.functions.json_text import parse_records
from beatmart.operators.columns import literal_frame
from beatmart.session import ship_module_by_value
from beatmart.sources.fetching import (
    RetryPolicy,
    Transport,
    fetch_all,
    render_url_template,
    open_url,
)
from beatmart.sources.tables import UNIT_KEY, DataFolder
from beatmart.storage.files import escape_glob, exists
from beatmart.storage.scratch import materialize

ship_module_by_value(__name__)

RECORDS_PER_CHUNK = 1000


@dataclass(frozen=True)
class SearchResponses:
    """Responses from the search service. Attempts beyond ``max_attempts`` are ignored."""

    fetches: DataFrame
    chunks: DataFrame
    max_attempts: int = RetryPolicy.attempts

    @classmethod
    def recorded_in(cls, folder: DataFolder) -> "SearchResponses":
        """Load the responses recorded in a data folder."""
        return cls(folder["search_fetches"], folder["search_chunks"])


class SearchService(Protocol):
    """Interface for a source of search records.

    A load writes and logs its results after each batch of ``units_at_once`` units. The batch size
    is None for sources that are free to fetch again.
    """

    units_at_once: int | None

    def forces(self) -> DataFrame:
        """Return the ``force_name`` of every listed force."""

    def fetch(self, units: DataFrame) -> SearchResponses:
        """Fetch the responses for the given ``force_name`` and ``batch_month`` pairs."""


@dataclass(frozen=True)
class RecordedSearchService:
    """Replays a data folder's responses up to the policy's attempt limit, without retry delays."""

    folder: DataFolder
    policy: RetryPolicy = RetryPolicy()
    units_at_once: int | None = None

    def forces(self) -> DataFrame:
        return self.folder["police_forces"].select("force_name")

    def fetch(self, units: DataFrame) -> SearchResponses:
        fetches = self.folder["search_fetches"].join(units, UNIT_KEY, "left_semi")
        return SearchResponses(
            fetches, self.folder["search_chunks"], self.policy.attempts
        )


def parse_force_list(responses: DataFrame) -> DataFrame:
    """Parse the JSON arrays in ``body`` and return each distinct ``id`` as ``force_name``."""
    forces = responses.select(explode(parse_records(col("body"))).alias("force"))
    return forces.select(col("force")["id"].alias("force_name")).dropna().distinct()


@dataclass(frozen=True)
class LandedSearchService:
    """Reads responses that were landed as JSON files.

    The folder holds the force list as ``forces.json``, and each unit's response as one or more
    arrays in ``FORCE/YYYY-MM/*.json``. Only the directories of the requested units are read.
    """

    spark: SparkSession
    folder: str
    units_at_once: int | None = None

    def forces(self) -> DataFrame:
        if not exists(self.spark, f"{self.folder}/forces.json"):
            return literal_frame(self.spark, [], "force_name string")
        raw_df = self.spark.read.text(f"{self.folder}/forces.json", wholetext=True)
        return parse_force_list(raw_df.toDF("body"))

    def fetch(self, units: DataFrame) -> SearchResponses:
        # Safe to collect: the number of units is bounded by the number of forces and months.
        paths = (
            "/".join([self.folder, *unit]) for unit in units.select(UNIT_KEY).collect()
        )
        existing_paths = [
            escape_glob(path) for path in paths if exists(self.spark, path)
        ]
        files = self.spark.read.text(
            existing_paths, wholetext=True, pathGlobFilter="*.json"
        )
        file_path = col("_metadata.file_path")
        force, month = (
            url_decode(split_part(file_path, lit("/"), lit(i))) for i in (-3, -2)
        )
        chunks = files.select(
            file_path.alias("chunk_id"),
            concat_ws("/", force, month).alias("fetch_id"),
            force.alias("force_name"),
            month.alias("batch_month"),
            col("value").alias("body"),
        )
        fetches = chunks.select("fetch_id", *UNIT_KEY).distinct()
        success_cols = {"attempt": lit(1), "http_status": lit(200)}
        return SearchResponses(materialize(fetches.withColumns(success_cols)), chunks)


def _split_into_chunks(body: str) -> list[str]:
    """Split a JSON array of objects into smaller arrays, preserving each object's raw text."""
    records = json.loads(body)
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise ValueError("The body is not an array of objects")
    decoder = json.JSONDecoder()
    raw_records = []
    end = 0
    for _ in records:
        start = body.index("{", end)
        end = decoder.raw_decode(body, start)[1]
        raw_records.append(body[start:end])
    return [
        f"[{','.join(chunk)}]" for chunk in batched(raw_records, RECORDS_PER_CHUNK)
    ] or ["[]"]


@dataclass(frozen=True)
class LiveSearchService:
    """Calls the live service. ``searches_url`` contains the placeholders {force} and {month}."""

    spark: SparkSession
    forces_url: str
    searches_url: str
    policy: RetryPolicy = RetryPolicy()
    transport: Transport = open_url
    units_at_once: int | None = 64

    def forces(self) -> DataFrame:
        request = literal_frame(self.spark, [(self.forces_url,)], "url string")
        responses = fetch_all(request, self.transport, _split_into_chunks, self.policy)
        return parse_force_list(responses.where(col("http_status") == 200))

    def fetch(self, units: DataFrame) -> SearchResponses:
        url = render_url_template(
            self.searches_url, force=col("force_name"), month=col("batch_month")
        )
        requests = units.select(*UNIT_KEY, url.alias("url"))
        responses = fetch_all(requests, self.transport, _split_into_chunks, self.policy)
        chunks = responses.withColumnsRenamed(
            {"piece_id": "chunk_id", "attempt_id": "fetch_id"}
        )
        fetches = chunks.select(
            "fetch_id", *UNIT_KEY, "attempt", "http_status"
        ).distinct()
        return SearchResponses(fetches, chunks, self.policy.attempts)
