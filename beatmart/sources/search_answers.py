"""Parse search service responses into raw rows.

A fetch is valid if it succeeded and all of its chunks are JSON arrays of objects. The earliest
valid fetch is selected for each unit. Chunks delivered more than once are deduplicated.

The first pass over the bodies collects only each chunk's counts and keys, which determine the
selected responses, the schema and the summary. The second parses the selected chunks directly into
that schema. Only bodies with duplicate deliveries are shuffled.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    map_filter,
    map_keys,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from beatmart.functions import json_text
from beatmart.functions.json_text import STRICT_JSON_OPTIONS, parse_records
from beatmart.functions.rates import total
from beatmart.operators.columns import OTHER_KEYS, select_column_keys, get_max_columns
from beatmart.operators.joins import materialize_with_stats
from beatmart.session import run_concurrently
from beatmart.sources.search_service import SearchResponses
from beatmart.sources.tables import SEARCH_FIELDS, UNIT_KEY
from beatmart.storage.scratch import materialize_with_aggregates

logger = logging.getLogger(__name__)


def _count_populated_fields(record: Column) -> Column:
    populated = map_filter(
        record, lambda key, value: value.isNotNull() & (key != "force_name")
    )
    return size(array_distinct(map_keys(populated)))


def with_chunk_stats(chunks: DataFrame) -> DataFrame:
    """Add each ``body``'s ``record_count``, distinct ``keys`` and ``filled_cells``.

    All are null for a malformed body. ``filled_cells`` excludes a record's ``force_name`` field.
    """
    keys = flatten(transform("_records", lambda record: map_keys(record)))
    stats = {
        "record_count": array_size("_records"),
        "keys": array_distinct(keys),
        "filled_cells": aggregate(
            "_records", lit(0), lambda acc, x: acc + _count_populated_fields(x)
        ),
    }
    parsed = chunks.withColumn("_records", parse_records(col("body")))
    return parsed.withColumns(stats).drop("_records")


def infer_record_keys(
    chunk_stats: DataFrame, standard_only: bool = False
) -> tuple[list[str], bool]:
    """Return the keys to use as columns, in their original case, and whether extra keys remain.

    A chunk whose key count alone exceeds the column limit contributes no new columns.
    """
    is_narrow = size("keys") <= get_max_columns(chunk_stats.sparkSession)
    is_standard = col("key").rlike(rf"(?i)^({'|'.join(SEARCH_FIELDS)})\z")
    keys = chunk_stats.select(
        is_narrow.alias("is_narrow"), explode("keys").alias("key")
    )
    keys = keys.groupBy("key").agg(count_if("is_narrow").alias("chunks"))
    keys = keys.withColumn("is_standard", is_standard)
    candidates = keys.where("is_standard") if standard_only else keys
    rows, has_extras = select_column_keys(
        candidates, desc("is_standard"), desc("chunks"), "key"
    )
    selected_keys = sorted(row.key for row in rows if row.is_standard or row.chunks)
    return selected_keys, has_extras or len(selected_keys) < len(rows)


def explode_records(
    chunks: DataFrame, keys: Sequence[str], has_extras: bool = False
) -> DataFrame:
    """Explode each well-formed ``body`` into rows of strings, keeping the chunk's other columns.

    The standard columns come first, followed by one for each of the other ``keys``. Keys match
    columns case-insensitively. Strings are unescaped, numbers keep their digits and nested values
    stay JSON. With ``has_extras``, a final column holds a record's remaining fields as JSON.
    """
    meta_cols = chunks.drop("body").columns
    keys = list(
        dict.fromkeys(
            [*SEARCH_FIELDS, *(key for key in keys if key.lower() not in meta_cols)]
        )
    )
    is_escaped = col("_shielded")
    body = when(is_escaped, json_text.escape_numbers(col("body"))).otherwise(
        col("body")
    )

    def unescape(value: Column) -> Column:
        return when(is_escaped, json_text.unescape_numbers(value)).otherwise(value)

    def build_schema(names: Sequence[str]) -> ArrayType:
        return ArrayType(
            StructType([StructField(name, StringType()) for name in names])
        )

    # Use positional field names: JSON keys may differ only by case, but field names cannot.
    names = [f"value_{index}" for index in range(len(keys))]
    arrays = [
        from_json(body, build_schema(keys), STRICT_JSON_OPTIONS)
        .cast(build_schema(names))
        .alias("_record")
    ]
    if has_extras:
        arrays.append(
            from_json(body, "array<map<string, string>>", STRICT_JSON_OPTIONS).alias(
                "_members"
            )
        )
    flagged = chunks.withColumn("_shielded", json_text.has_lossy_number(col("body")))
    records = flagged.select(*meta_cols, is_escaped, inline(arrays_zip(*arrays)))

    case_variants: dict[str, list[Column]] = {}
    for key, name in zip(keys, names):
        case_variants.setdefault(key.lower(), []).append(col("_record")[name])
    columns = [
        *(
            unescape(coalesce(*cols)).alias(name)
            for name, cols in case_variants.items()
        ),
        *meta_cols,
    ]
    if has_extras:
        extra_fields = map_filter("_members", lambda key, _: ~key.isin(keys))
        extra_json = to_json(
            transform_values(extra_fields, lambda _, value: unescape(value))
        )
        columns.append(nullif(extra_json, lit("{}")).alias(OTHER_KEYS))
    return records.select(columns)


def _is_malformed() -> Column:
    return col("record_count").isNull()


def _succeeded(responses: SearchResponses) -> Column:
    return (col("http_status") == 200) & col("attempt").between(
        1, responses.max_attempts
    )


def _filter_successful_chunks(responses: SearchResponses) -> DataFrame:
    successful_fetches = responses.fetches.where(_succeeded(responses))
    chunks = responses.chunks.select("chunk_id", "fetch_id", "body")
    return chunks.join(successful_fetches, "fetch_id", "left_semi")


def _select_earliest_responses(
    responses: SearchResponses, distinct_chunks: DataFrame
) -> DataFrame:
    fetch_stats = distinct_chunks.groupBy("fetch_id").agg(
        total("record_count").alias("record_count"),
        count_if(_is_malformed()).alias("malformed"),
    )
    fetches = responses.fetches.join(fetch_stats, "fetch_id", "left")
    fetches = fetches.fillna(0, ["record_count", "malformed"])
    is_valid = _succeeded(responses) & (col("malformed") == 0)
    earliest_valid = F.min(
        when(is_valid, struct("attempt", "fetch_id", "record_count"))
    )
    record_count = col("answer.record_count")
    status = (
        when(record_count > 0, "ok")
        .when(record_count == 0, "empty")
        .otherwise("failed")
    )
    return (
        fetches.groupBy(UNIT_KEY)
        .agg(earliest_valid.alias("answer"))
        .select(
            *UNIT_KEY,
            status.alias("status"),
            "answer.fetch_id",
            coalesce("answer.attempt", lit(responses.max_attempts)).alias("attempts"),
            coalesce(record_count, lit(0)).alias("record_count"),
        )
    )


def fetch_statuses(responses: SearchResponses) -> DataFrame:
    """Return each unit's fetch status: ``ok`` (has records), ``empty`` or ``failed``.

    Records are counted without extracting fields, so this is cheaper than ``ParsedResponses``.
    """
    record_count = array_size(parse_records(col("body"), "struct<>"))
    chunk_sizes = _filter_successful_chunks(responses).withColumn(
        "record_count", record_count
    )
    return _select_earliest_responses(responses, chunk_sizes.drop("body").distinct())


class ParsedResponses:
    """The earliest valid response per unit. ``units`` matches the output of ``fetch_statuses``."""

    def __init__(self, responses: SearchResponses):
        stats = with_chunk_stats(_filter_successful_chunks(responses)).drop("body")
        stats = stats.groupBy(stats.columns).agg(count("*").alias("deliveries"))
        self._described, metrics = materialize_with_aggregates(
            stats, malformed=count_if(_is_malformed())
        )
        if metrics["malformed"]:
            logger.warning(
                "%d chunks of successful fetches are malformed", metrics["malformed"]
            )
        units, self._repeated = run_concurrently(
            stats.sparkSession,
            lambda: materialize_with_stats(
                _select_earliest_responses(responses, self._described)
            ),
            lambda: materialize_with_stats(
                self._described.where(col("deliveries") > 1).select("chunk_id")
            ),
        )
        self.units = units.frame
        self._chosen = units.for_join(self.with_records().select("fetch_id", *UNIT_KEY))
        self._chunks = responses.chunks.select("chunk_id", "fetch_id", "body")

    def with_records(self) -> DataFrame:
        """Return the units whose selected response has at least one record."""
        return self.units.where(col("status") == "ok")

    def malformed_chunks(self) -> DataFrame:
        """Return the malformed chunks that invalidated an otherwise successful fetch."""
        return self._described.where(_is_malformed()).select("fetch_id", "chunk_id")

    def standard_rows(self) -> DataFrame:
        """Return the records with their unit key and only the standard columns, as strings."""
        keys, _ = infer_record_keys(
            self._of_answers(self._described), standard_only=True
        )
        return explode_records(self._bodies(), keys)

    def all_rows(self, **meta_cols: Column) -> DataFrame:
        """Return the records with their unit key, a string column per key, and ``meta_cols``."""
        keys, has_extras = infer_record_keys(self._of_answers(self._described))
        return explode_records(self._bodies().withColumns(meta_cols), keys, has_extras)

    def summary(self) -> DataFrame:
        """Profile each selected response: row count, source column names and null percentage.

        ``force_name`` is added to every row, so it counts as a column that is never null.
        """
        stats = self._of_answers(self._described)
        columns = (
            stats.select(
                *UNIT_KEY, explode(array_append("keys", "force_name")).alias("key")
            )
            .distinct()
            .groupBy(UNIT_KEY)
            .agg(sort_array(collect_list("key")).alias("names"))
        )
        counts = stats.groupBy(UNIT_KEY).agg(
            F.sum("record_count").alias("row_count"),
            (F.sum("record_count") + F.sum("filled_cells")).alias("filled"),
        )
        total_cells = col("row_count") * size("names")
        profiles = counts.join(columns, UNIT_KEY).select(
            *UNIT_KEY,
            "row_count",
            array_join("names", ",").alias("column_names"),
            size("names").cast("long").alias("column_count"),
            (100 * (total_cells - col("filled")) / total_cells).alias(
                "null_percentage"
            ),
        )
        return profiles.orderBy(UNIT_KEY)

    def _of_answers(self, chunks: DataFrame) -> DataFrame:
        return chunks.join(self._chosen, "fetch_id")

    def _bodies(self) -> DataFrame:
        chunks = self._of_answers(self._chunks)
        if self._repeated.rows:
            duplicates = self._repeated.for_join()
            deduped = chunks.join(duplicates, "chunk_id", "left_semi").dropDuplicates(
                ["chunk_id"]
            )
            chunks = chunks.join(duplicates, "chunk_id", "left_anti").unionByName(
                deduped
            )
        return chunks.select(*UNIT_KEY, "body")
