"""A Parquet table with schema evolution: new columns in a batch are added to the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from beatmart.functions.names import column, deduplicate_column_names
from beatmart.operators.columns import as_text
from beatmart.operators.joins import broadcast_if_small, join_null_safe
from beatmart.storage.files import MetadataLog, sql_file_reference, qualify_path
from beatmart.storage.tables import (
    BlueGreenTable,
    WriteMode,
    empty_table,
    safe_partition_value,
    is_hashed_name,
)


def _cast_to_stored_type(
    source_field: StructField, target_field: StructField
) -> Column:
    value = column(source_field.name)
    if target_field.dataType == StringType():
        return as_text(value, source_field.dataType).alias(target_field.name)
    return value.cast(target_field.dataType).alias(target_field.name)


class RawTable:
    """A table with one partition directory per combination of ``partition_by`` values.

    The schema is stored in a metadata log next to the data, so readers need not open every file's
    footer, and older files return null for columns added later. With ``clustered``, rows are
    rebalanced by partition before writing. Disable it for batches that write a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        clustered: bool = True,
    ):
        self._spark = spark
        self._path = path
        self._partition_by = list(partition_by)
        self._folders = {
            f"_{name}": safe_partition_value(col(name)) for name in partition_by
        }
        self._clustered = clustered and bool(partition_by)
        self._columns = MetadataLog(spark, f"{path}/_columns")
        self._history = MetadataLog(spark, f"{path}/_history")

    @property
    def schema(self) -> StructType:
        """The table's schema, which is empty if the table does not exist yet."""
        entry = self._columns.latest()
        return StructType.fromJson(entry["schema"]) if entry else StructType()

    def exists(self) -> bool:
        """Check whether the table has been created."""
        return self._columns.latest() is not None

    def start_from(self, history_path: str, schema: StructType) -> None:
        """Bootstrap this table from an existing Parquet table, without copying its data.

        The historical files are never modified. A partition written later supersedes the
        historical rows of that partition.
        """
        self._history.add(
            path=qualify_path(self._spark, history_path), schema=schema.jsonValue()
        )
        self.add_columns(schema)

    def add_columns(self, schema: StructType) -> list[str]:
        """Create the table or add missing columns (case-insensitive); return the added names."""
        fields = self.schema.fields
        existing = {field.name.lower() for field in fields}
        added = [
            StructField(f.name, f.dataType)
            for f in schema
            if f.name.lower() not in existing
        ]
        if added:
            self._columns.add(schema=StructType(fields + added).jsonValue())
        return [field.name for field in added]

    def read(self, **partition: str | int) -> DataFrame:
        """Read all rows, or prune to the partitions matching the given values."""
        written_df = self.read_written(**partition)
        history_df = self._read_history()
        if history_df is None:
            return written_df
        for name, value in partition.items():
            history_df = history_df.where(col(name) == value)
        if self._partition_by:
            written_keys = broadcast_if_small(
                self._written_sizes(**partition).drop("count")
            )
            history_df = join_null_safe(
                history_df, written_keys, self._partition_by, "left_anti"
            )
        return written_df.unionByName(history_df, allowMissingColumns=True)

    def read_written(self, **partition: str | int) -> DataFrame:
        """Read the table without its historical rows, optionally filtered by partition values."""
        return self._in_folders(**partition).drop(*self._folders)

    def partition_sizes(self) -> DataFrame:
        """Return each partition's row ``count``, using the Parquet footers.

        Historical rows are counted only on the first call, and those counts are persisted.
        """
        written_counts = self._written_sizes()
        history_df = self._read_history()
        if history_df is None:
            return written_counts
        counts_table = BlueGreenTable(self._spark, f"{self._path}/_history/sizes")
        if counts_table.read() is None:
            counts_table.replace(history_df.groupBy(self._partition_by).count())
        history_counts = join_null_safe(
            counts_table.read(),
            written_counts.drop("count"),
            self._partition_by,
            "left_anti",
        )
        return written_counts.unionByName(history_counts)

    def in_sql(self, columns: Sequence[str]) -> str:
        """Build a subquery for the current rows. ``columns`` must be present in every batch."""
        # Querying files directly requires at least one file for schema inference.
        placeholder = "/".join(f"{folder}=x_none" for folder in self._folders)
        empty_table(self._spark, self.schema).write.parquet(
            f"{self._path}/{placeholder}", "ignore"
        )
        select = f"SELECT {', '.join(columns)} FROM"
        table_ref = sql_file_reference(self._spark, self._path)
        history = self._history.latest()
        if history is None:
            return f"({select} {table_ref})"
        condition = " AND ".join(
            f"earlier.{name} <=> own.{name}" for name in self._partition_by
        )
        written_keys = (
            f"(SELECT DISTINCT {', '.join(self._partition_by)} FROM {table_ref}) AS own"
        )
        history_ref = f"{sql_file_reference(self._spark, history['path'])} AS earlier"
        return f"({select} {table_ref} UNION ALL {select} {history_ref} ANTI JOIN {written_keys} ON {condition})"

    def append(self, batch: DataFrame) -> list[str]:
        """Append rows, matching columns by name, and return the names of any new columns."""
        return self._write(batch, "append")

    def replace_partitions(self, batch: DataFrame) -> list[str]:
        """Like ``append``, but overwrite the partitions present in the batch. Idempotent."""
        return self._write(batch, "overwrite")

    def _read_history(self) -> DataFrame | None:
        history = self._history.latest()
        if history is None:
            return None
        reader = self._spark.read.schema(StructType.fromJson(history["schema"]))
        return reader.parquet(history["path"])

    def _in_folders(self, **partition: str | int) -> DataFrame:
        partition_fields = [StructField(name, StringType()) for name in self._folders]
        df = self._spark.read.schema(
            StructType(self.schema.fields + partition_fields)
        ).parquet(self._path)
        for name, value in partition.items():
            df = df.where(col(f"_{name}") == safe_partition_value(lit(value)))
        return df

    def _written_sizes(self, **partition: str | int) -> DataFrame:
        """Count rows per partition by directory name, scanning data only for hashed names."""
        df = self._in_folders(**partition)
        is_hashed = array_contains(array(*map(is_hashed_name, self._folders)), True)
        dtypes = dict(df.dtypes)
        keys = [
            col(f"_{name}").cast(dtypes[name]).alias(name)
            for name in self._partition_by
        ]
        unhashed_counts = df.where(~is_hashed).groupBy(keys).count()
        return unhashed_counts.union(
            df.where(is_hashed).groupBy(self._partition_by).count()
        )

    def _write(self, batch: DataFrame, mode: WriteMode) -> list[str]:
        batch = batch.toDF(
            *deduplicate_column_names(batch.columns, taken=self._folders)
        )
        added_columns = self.add_columns(batch.schema)
        target_fields = {field.name.lower(): field for field in self.schema}
        df = batch.select(
            [
                _cast_to_stored_type(f, target_fields[f.name.lower()])
                for f in batch.schema
            ]
        )
        if self._clustered:
            # Unlike repartition, rebalance splits a partition that is too large for one task.
            df = df.hint("rebalance", *self._partition_by)
        writer = df.withColumns(self._folders).write.partitionBy(*self._folders)
        writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )
        return added_columns
