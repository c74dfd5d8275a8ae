import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from beatmart.session import get_spark
from tests.awkward import build_edge_case_tables
from tests.builders import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # One session runs thousands of small jobs, each with its own generated code.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        # A time zone with DST exposes code that treats wall-clock times as instants.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session that treats all tables and graphs as large and duplicate keys as skewed."""
    session = spark.newSession()
    session.conf.set("spark.beatmart.broadcastBytes", "-1")
    session.conf.set("spark.beatmart.hotKeyRows", "1")
    session.conf.set("spark.beatmart.edgesPerTask", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, tiny_data) -> str:
    return write_folder(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables(tiny_data)
    )


@pytest.fixture(params=["data", "awkward_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
