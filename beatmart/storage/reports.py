"""Run reports, persisted in full for inspection after the run."""

import logging
from datetime import datetime
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

logger = logging.getLogger(__name__)


class Reports:
    """Reports for a single run, stored as Parquet tables in a folder named by start timestamp."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/{datetime.now():%Y-%m-%d-%H%M%S-%f}"
        self._files: dict[str, set[str]] = {}

    def path_of(self, name: str) -> str:
        """Return the path of the named report."""
        return f"{self._folder}/{name}"

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a report and read back only the newly written rows."""
        path = self.path_of(name)
        reader = self._spark.read.schema(df.schema)
        existing_files = self._files.get(name, set())
        df.write.mode("append").parquet(path)
        logger.info("Reported %s in %s", name, path)
        self._files[name] = set(reader.parquet(path).inputFiles())
        return reader.parquet(
            *(f"{path}/{basename(file)}" for file in self._files[name] - existing_files)
        )

    def read(self, name: str) -> DataFrame:
        """Read all rows appended to a report during this run."""
        return self._spark.read.parquet(self.path_of(name))


def to_load_report_items(
    df: DataFrame,
    item: Column,
    reason: Column,
    row_count: Column,
    column_count: Column,
    skipped: Column | bool = False,
) -> DataFrame:
    """Classify each unit, layer or file in a load as skipped, failed, empty or loaded.

    A non-null ``reason`` indicates failure. Row and column counts are zero unless the item loaded.
    """
    status = when(lit(skipped), "skipped").when(reason.isNotNull(), "failed")
    status = status.when(row_count > 0, "loaded").otherwise("empty")

    def zero_unless_loaded(count: Column) -> Column:
        return when(status == "loaded", count).otherwise(0).cast("long")

    return df.select(
        item.alias("item"),
        status.alias("status"),
        zero_unless_loaded(row_count).alias("row_count"),
        zero_unless_loaded(column_count).alias("column_count"),
        when(status == "failed", reason).alias("reason"),
    )
