"""Test that streams match their SQL equivalents regardless of row order, batching or failures."""

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from beatmart.catalog import all_queries
from beatmart.session import run_concurrently
from beatmart.sources.tables import DataFolder
from beatmart.sql import equivalent_sql
from beatmart.storage.files import MetadataLog
from beatmart.streaming.ingest import ChunkLoader, keep_latest_loads
from tests.builders import (
    arrow_table,
    make_chunk,
    fetch,
    frame,
    location,
    read_rows,
    make_search,
)
from tests.support import Stop, assert_same_rows, run_sql, stop

STREAMS = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}


def append_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in the table's directory."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_street_searches(*timestamps: str) -> list[dict]:
    return [
        make_search(location=location(3, 3, street_id=7), datetime=ts)
        for ts in timestamps
    ]


def make_load(day: int) -> list[dict]:
    return [make_search(force_name="reloaded", loaded_at=datetime(2024, 5, day))] * day


# The first batch raises an alert that the second retracts, and the third merges two sessions.
# The latest load of one force-month spans two batches; its second part arrives with an older load.
EDGE_CASE_BATCHES = [
    make_street_searches(*["2024-03-04T10:00:00"] * 5, "2024-03-31T23:30:00")
    + make_load(2),
    make_street_searches(*["2024-02-06T10:00:00"] * 7, "2024-04-01T01:30:00")
    + make_load(3),
    make_street_searches("2024-04-01T00:30:00") + make_load(3) + make_load(1),
]


@pytest.fixture(scope="module")
def arrivals(spark, awkward_data, tmp_path_factory) -> tuple[str, dict]:
    """Stream shuffled rows in three batches; return the source folder and each stream's result."""
    folder = tmp_path_factory.mktemp("arrivals")
    target_dir = tmp_path_factory.mktemp("targets")
    for table in ("lsoa_raw", "search_fetches"):
        append_file(folder, table, read_rows(awkward_data, table))
    searches, chunks = (
        read_rows(awkward_data, name) for name in ("searches_raw", "search_chunks")
    )
    for rows in (searches, chunks):
        random.Random(8).shuffle(rows)

    def write_batch(index: int) -> None:
        append_file(
            folder, "searches_raw", searches[index::3] + EDGE_CASE_BATCHES[index]
        )
        append_file(folder, "search_chunks", chunks[index::3])

    def run_stream(name: str):
        try:
            return STREAMS[name](spark, str(folder), str(target_dir / name))
        except StreamingQueryException as error:
            if "support.Stop" not in str(error):
                raise
            return None

    def run_all() -> dict:
        return dict(
            zip(
                STREAMS,
                run_concurrently(
                    spark, *(partial(run_stream, name) for name in STREAMS)
                ),
            )
        )

    def failing_foreach_batch(
        writer, handler, original_foreach_batch=DataStreamWriter.foreachBatch
    ):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise Stop

        return original_foreach_batch(writer, process_then_fail)

    write_batch(0)
    run_all()
    write_batch(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with patch.context() as metadata_log_patch:
            metadata_log_patch.setattr(MetadataLog, "add", stop)
            assert set(run_all().values()) == {None}
        assert set(run_all().values()) == {None}
    write_batch(2)
    run_all()
    return str(folder), run_all()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_despite_reordering_batching_and_failures(arrivals, name):
    folder, results = arrivals
    assert_same_rows(results[name], run_sql(equivalent_sql(name), folder))


def test_new_fields_are_loaded_and_rejected_chunks_quarantined(spark, tmp_path):
    fetches = [fetch(1, "north", "2024-01"), fetch(2, "north", "2024-02", status=500)]
    loader = ChunkLoader(
        frame(spark, "search_fetches", fetches), str(tmp_path / "target")
    )
    # The second chunk has a synthetic truncated body.
    chunks = [
        make_chunk(1, 1, [{"Camera": True}]),
        make_chunk(2, 1, "[{"),
        make_chunk(3, 2, []),
    ]
    append_file(tmp_path, "search_chunks", chunks)
    loader.run(DataFolder(spark, str(tmp_path)).stream("search_chunks"))
    assert_same_rows(
        loader.searches.read().select("force_name", "camera"), [("north", "true")]
    )
    assert_same_rows(
        loader.quarantine.read().select("chunk_id", "body"), [(2, "[{"), (3, "[]")]
    )


def test_chunk_with_too_many_fields_does_not_block_stream(spark, tmp_path):
    loader = ChunkLoader(
        frame(spark, "search_fetches", [fetch(1, "a", "2024-01")]), str(tmp_path)
    )
    wide_row = dict.fromkeys(map(str, range(17_000)), "x")
    append_file(
        tmp_path,
        "search_chunks",
        [make_chunk(1, 1, [wide_row]), make_chunk(2, 1, [{}])],
    )
    loader.run(DataFolder(spark, str(tmp_path)).stream("search_chunks"))
    assert_same_rows(loader.report(), [(1, "a", "2024-01", 2, 0, 2)])


def test_newer_load_rewrites_only_its_partition(spark, tmp_path):
    def ingest_and_list_files(rows: list[dict]) -> set[str]:
        append_file(tmp_path, "searches_raw", rows)
        searches_df = DataFolder(spark, str(tmp_path)).stream("searches_raw")
        return set(
            keep_latest_loads(searches_df, str(tmp_path / "target")).read().inputFiles()
        )

    before = ingest_and_list_files([make_search(force_name=force) for force in "abc"])
    after = ingest_and_list_files(
        [make_search(force_name="b", loaded_at=datetime(2024, 6, 1))]
    )
    assert len(before) == len(after) == 3
    assert [Path(file).parent.stem for file in after - before] == ["_folder=b-2024-03"]
