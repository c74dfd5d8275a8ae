"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

MICRO_BATCH = "micro_batch"


def run_available_batches(
    stream_df: DataFrame, target: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on every pending micro-batch, then stop.

    The checkpoint is stored under ``target``. An interrupted batch is replayed with the same ID
    and rows, so ``process_batch`` must be idempotent. Spark does not prune columns through
    ``foreachBatch``, so select only the required columns beforehand.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{target}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``micro_batch`` column so that a replayed batch can overwrite its earlier output."""
    return df.withColumn(MICRO_BATCH, lit(batch_id).cast("long"))
