import json
from datetime import datetime

import pytest

from beatmart.loads import queries
from beatmart.loads.replays import remove_replayed_loads
from beatmart.sources import fetching
from beatmart.sources.fetching import RetryPolicy
from beatmart.sources.search_answers import ParsedResponses
from beatmart.sources.search_service import (
    LiveSearchService,
    SearchResponses,
)
from beatmart.sources.tables import SEARCH_FIELDS, UNIT_KEY, DataFolder
from tests.builders import (
    make_chunk,
    fetch,
    frame,
    read_rows,
    make_search,
    write_folder,
)
from tests.support import assert_same_rows, sorted_rows, sql_rows, stop

NO_DELAY_RETRY_POLICY = RetryPolicy(first_wait=0, pace=0, workers=2)


@pytest.fixture
def recorded(spark, tmp_path) -> DataFolder:
    folder = write_folder(
        tmp_path / "data",
        police_forces=[{"force_name": "north"}],
        search_fetches=[
            fetch(1, "north", "2024-01", attempt=1),
            fetch(2, "north", "2024-01", attempt=2),
            fetch(3, "north", "2024-02"),
            fetch(4, "north", "2024-03", status=503),
            fetch(5, "north", "2024-03", attempt=6),
        ],
        search_chunks=[
            make_chunk(1, 1, [{"gender": "spoiled"}]),
            # Synthetic truncated response body.
            make_chunk(2, 1, '[{"gender": "Ma'),
            *[make_chunk(3, 2, [{"GENDER": "Male", "camera": True}] * 2)] * 2,
            make_chunk(4, 3, []),
            make_chunk(5, 5, [{"gender": "too late"}]),
        ],
    )
    return DataFolder(spark, folder)


def test_malformed_chunks_are_reported(recorded):
    assert_same_rows(
        ParsedResponses(SearchResponses.recorded_in(recorded)).malformed_chunks(),
        [(1, 2)],
    )


def test_preserves_numeric_precision_and_skips_shuffle_for_single_chunk(
    spark, tmp_path, capsys
):
    nested_json = (
        '{"latitude":51.12345678901234567890,"list":[-1e-7,2],"note":"\\": 0.00001"}'
    )
    body = f'[{{"gender": 0.00001, "type": 12345678.5, "outcome": 7, "location": {nested_json}}}]'
    (tmp_path / "answer").write_text(body)
    source = LiveSearchService(
        spark, "", f"{tmp_path.as_uri()}/answer", NO_DELAY_RETRY_POLICY
    )
    batch_df = spark.sql("SELECT 'north' AS force_name, '2024-01' AS batch_month")
    parsed_df = ParsedResponses(source.fetch(batch_df)).standard_rows()
    expected = [("0.00001", "12345678.5", "7", nested_json)]
    assert_same_rows(
        parsed_df.select("gender", "type", "outcome", "location"), expected
    )

    parsed_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_requests_are_rate_limited_and_retried_with_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(fetching.time, "sleep", delays.append)
    policy = RetryPolicy(workers=1)
    attempts = list(
        fetching.fetch_with_retries(
            "url", lambda url, timeout: (500, "fault"), list, policy
        )
    )
    assert attempts == [(attempt, 500, ["fault"]) for attempt in range(1, 6)]
    assert delays[::2] == [0.1] * 5 and delays[1::2] == [2, 4, 8, 16, 32]

    responses = iter([(429, "slow down"), (200, "ab")])
    policy = RetryPolicy(throttled_wait=30, pace=0)
    attempts = list(
        fetching.fetch_with_retries(
            "url", lambda url, timeout: next(responses), list, policy
        )
    )
    assert attempts == [(1, 429, ["slow down"]), (2, 200, ["a", "b"])]
    assert delays[10:] == [0, 30, 0]


def test_removes_replayed_loads_and_keeps_duplicates_within_a_load(spark, tmp_path):
    def make_rows(day, *genders, **fields):
        return [
            make_search(gender=g, loaded_at=datetime(2024, 5, day), **fields)
            for g in genders
        ]

    latest_rows = make_rows(2, "a", "b", "b") + make_rows(
        2, "a", None, force_name="south"
    )
    latest_rows += make_rows(1, "a", force_name=None)
    superseded_rows = make_rows(1, "a", "a", "b") + make_rows(
        1, None, "a", force_name="south"
    )
    report_df = remove_replayed_loads(
        frame(spark, "searches_raw", latest_rows + superseded_rows), str(tmp_path)
    )
    assert_same_rows(
        report_df.select("force_name", "identical"), [("north", False), ("south", True)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), frame(spark, "searches_raw", latest_rows)
    )


def test_scanned_rows_match_response_records(spark, data):
    def serialize_value(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, sort_keys=True)
        )

    batches_by_fetch_id = {
        batch["fetch_id"]: batch for batch in sql_rows("fetch_search_batches", data)
    }
    expected = []
    for chunk in {
        row["chunk_id"]: row for row in read_rows(data, "search_chunks")
    }.values():
        if batch := batches_by_fetch_id.get(chunk["fetch_id"]):
            for record in json.loads(chunk["body"]):
                values = {
                    key.lower(): serialize_value(value) for key, value in record.items()
                }
                expected.append(
                    (*map(values.get, SEARCH_FIELDS), *map(batch.get, UNIT_KEY))
                )

    actual = [
        [
            serialize_value(json.loads(value)) if value and value[0] == "{" else value
            for value in row
        ]
        for row in sorted_rows(queries.scan_search_batches(spark, data))
    ]
    assert_same_rows(actual, expected)
