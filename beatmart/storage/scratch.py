"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
import threading
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from beatmart.storage.files import make_temporary_folder

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's folder under ``spark.checkpoint.dir`` (required outside local mode)."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors reach"
                )
            checkpoint_dir = checkpoint_dir or make_temporary_folder(
                spark, tempfile.gettempdir(), "beatmart"
            )
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that lasts for the lifetime of the application."""
    return make_temporary_folder(spark, shared_folder(spark), purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregates in the same job."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df), observation.get


def materialize_as_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet so that Spark has accurate size statistics.

    Use this in loops: a checkpoint retains the size estimate, which multiplies with every join.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
