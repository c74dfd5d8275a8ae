"""Parquet tables that apply each micro-batch exactly once, even if the stream is interrupted."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, when
from pyspark.sql.types import StructType

from beatmart.operators.joins import join_null_safe, materialize_with_stats
from beatmart.storage.files import MetadataLog
from beatmart.storage.tables import SLOTS, empty_table, safe_partition_value

WITHDRAWN = "withdrawn"
_FOLDER = "_folder"


class PartitionedTable:
    """A table in which each batch rewrites only the partitions it changes.

    ``part`` is the partition expression, such as a row's month. As in ``BlueGreenTable``, each
    partition has two slots. A batch writes to the inactive slots and then commits them to the
    metadata log along with its batch ID, which makes the write atomic and idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, part: Column
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part = safe_partition_value(part)
        self._notes = MetadataLog(spark, f"{path}/_batches")

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return self._notes.latest() is None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        partitions = None if partitions is None else set(partitions)
        paths = [
            f"{self._path}/{_FOLDER}={partition}.{slot}"
            for partition, slot in self._state()["sides"].items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the partition values in ``df``; the result is no larger than a table listing."""
        return df.agg(collect_set(self._part)).first()[0]

    def replace_parts(
        self, batch_id: int, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, unless this batch is already committed."""
        state = self._state()
        if state["batch_id"] >= batch_id:
            return
        first_slot, second_slot = SLOTS
        in_first_slot = [p for p, slot in state["sides"].items() if slot == first_slot]
        target_slot = when(self._part.isin(in_first_slot), second_slot).otherwise(
            first_slot
        )
        observation = Observation()
        (
            df.select(
                *self._schema.names,
                concat_ws(".", self._part, target_slot).alias(_FOLDER),
            )
            .hint("rebalance", _FOLDER)
            .observe(observation, collect_set(_FOLDER).alias("folders"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_FOLDER)
            .parquet(self._path)
        )
        unchanged_slots = {
            p: slot for p, slot in state["sides"].items() if p not in partitions
        }
        written_slots = dict(folder.split(".") for folder in observation.get["folders"])
        self._notes.add(batch_id=batch_id, sides=unchanged_slots | written_slots)

    def _state(self) -> dict:
        return self._notes.latest() or {"batch_id": -1, "sides": {}}


class MergeTable(PartitionedTable):
    """A ``PartitionedTable`` whose rows are unique by ``keys``, from which ``part`` is derived."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        part: Column,
    ):
        super().__init__(spark, path, schema, part)
        self._keys = list(keys)

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert the changes, replacing existing rows with matching keys.

        A change whose optional ``withdrawn`` column is true is treated as a delete.
        """
        if self.is_new():
            self.replace_parts(batch_id, [], _drop_withdrawn(changes))
            return
        batch = materialize_with_stats(changes, parts=collect_set(self._part))
        partitions = batch.aggregates["parts"]
        changed_keys = batch.for_join().select(self._keys)
        unchanged_df = join_null_safe(
            self.read(partitions), changed_keys, self._keys, "left_anti"
        )
        self.replace_parts(
            batch_id, partitions, unchanged_df.unionByName(_drop_withdrawn(batch.frame))
        )

    def accumulate(
        self,
        batch_id: int,
        counts: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge a batch's counts into the stored counts, using one aggregate per non-key column."""
        if self.is_new():
            self.replace_parts(batch_id, [], counts)
            return
        batch = materialize_with_stats(counts, parts=collect_set(self._part))
        partitions = batch.aggregates["parts"]
        combined_df = self.read(partitions).unionByName(batch.frame)
        aggs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        self.replace_parts(
            batch_id, partitions, combined_df.groupBy(self._keys).agg(*aggs)
        )


def _drop_withdrawn(changes: DataFrame) -> DataFrame:
    if WITHDRAWN not in changes.columns:
        return changes
    return changes.where(~col(WITHDRAWN)).drop(WITHDRAWN)
