"""Full-table writes and related table utilities."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, md5, when
from pyspark.sql.types import StructType

from beatmart.functions.names import column
from beatmart.storage.files import MetadataLog, exists, sql_file_reference
from beatmart.storage.scratch import scratch_folder

WriteMode = Literal["overwrite", "append"]
# The two folders that a blue-green table alternates between for atomic replacement.
SLOTS = ("blue", "green")
_COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, mode: WriteMode = "overwrite") -> DataFrame:
    """Overwrite or append to a Parquet table, creating it if needed, and return the stored table.

    On append, existing columns are cast to the table's types and new columns are added.
    """
    spark = df.sparkSession
    if mode == "append" and exists(spark, path):
        existing_schema = spark.read.option("mergeSchema", "true").parquet(path).schema
        fields_by_name = {
            field.name.lower(): field for field in (*df.schema, *existing_schema)
        }
        target_fields = [(name, fields_by_name[name.lower()]) for name in df.columns]
        cast_columns = [
            column(name).cast(field.dataType).alias(field.name)
            for name, field in target_fields
        ]
        df.select(cast_columns).write.mode(mode).parquet(path, compression=_COMPRESSION)
        return spark.read.option("mergeSchema", "true").parquet(path)
    df.write.mode(mode).parquet(path, compression=_COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, target: str | None) -> DataFrame:
    """Overwrite and return the table at ``target``, using a scratch folder if none is given."""
    return write_table(df, target or scratch_folder(df.sparkSession, "table"))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any union or join."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def safe_partition_value(value: Column) -> Column:
    """Return a filesystem-safe partition value, hashing values that are not already safe.

    Spark writes empty strings to the null partition, and long or accented values may break paths.
    """
    text = value.cast("string")
    safe_value = when(text.rlike(r"^[a-z0-9-]{1,64}\z"), text)
    return coalesce(safe_value, concat(lit("x_"), md5(text)), lit("x_null"))


def is_hashed_name(folder: str) -> Column:
    """Check whether a ``safe_partition_value`` column holds a hash or the null placeholder."""
    return col(folder).startswith("x_")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_shape(df: DataFrame) -> tuple[int, int]:
    """Return the row and column counts."""
    return df.count(), len(df.columns)


def preview(df: DataFrame, num_rows: int = 5) -> Sequence[Row]:
    """Return the first ``num_rows`` rows, sorted by all columns for a deterministic result."""
    return df.orderBy([column(name) for name in df.columns]).take(num_rows)


class BlueGreenTable:
    """An atomically replaced table whose next version can be derived from the current one.

    The table has two slots. A writer writes to the inactive slot and then commits it to the
    metadata log, so an interrupted run leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._notes = MetadataLog(spark, f"{path}/_current")

    def read(self) -> DataFrame | None:
        """Read the current version, or return None if no version has been committed."""
        commit = self._notes.latest()
        if commit is None:
            return None
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(f"{self._path}/{commit['side']}")

    def in_sql(self) -> str:
        """Return the Spark SQL table reference for the current version."""
        return sql_file_reference(
            self._spark, f"{self._path}/{self._notes.latest()['side']}"
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish a new version and return it."""
        slot = inactive_slot((self._notes.latest() or {}).get("side"))
        stored_df = write_table(df, f"{self._path}/{slot}")
        self._notes.add(side=slot, schema=df.schema.jsonValue())
        return stored_df


def inactive_slot(active_slot: str | None) -> str:
    """Return the slot that is free for writing while ``active_slot`` is in use."""
    return SLOTS[1] if active_slot == SLOTS[0] else SLOTS[0]
