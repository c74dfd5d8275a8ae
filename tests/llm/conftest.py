import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    make_edge_case_labels,
    make_edge_case_pages,
    write_tables,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    tables = {
        "documents": make_edge_case_documents(),
        "labels": make_edge_case_labels(),
        "pages": make_edge_case_pages(),
    }
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def strained_spark(shuffling_spark):
    """Return a session with broadcast joins disabled and very small Arrow batches."""
    session = shuffling_spark.newSession()
    for key in (
        "beatmart.broadcastBytes",
        "beatmart.hotKeyRows",
        "sql.autoBroadcastJoinThreshold",
    ):
        session.conf.set(f"spark.{key}", shuffling_spark.conf.get(f"spark.{key}"))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(
    params=[("spark", "data"), ("strained_spark", "odd_corpus")], ids=["usual", "odd"]
)
def setting(request) -> tuple:
    """Return a (session, data folder) pair for the default setup or the edge-case stress test."""
    return tuple(map(request.getfixturevalue, request.param))
