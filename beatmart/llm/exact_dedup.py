"""Exact deduplication using an extendible hash index on shared storage.

The index follows Fagin et al., "Extendible Hashing" (1979). The leading bits of a text's hash key
select a directory slot, which points to a bucket. An overflowing bucket is split on the next bit,
doubling the directory if necessary. Each bucket is therefore a key range, stored in a folder that
a single owner task writes. Hash collisions are resolved by chaining and bytewise comparison, so
correctness does not depend on the hash.
"""

import uuid
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from beatmart.llm.texts import text_or_empty
from beatmart.operators.joins import broadcast_if_small, lookup, materialize_for_shuffle
from beatmart.session import ship_module_by_value
from beatmart.storage.files import MetadataLog
from beatmart.storage.scratch import materialize, scratch_folder

ship_module_by_value(__name__)

BUCKET_BYTES = 64 << 20
KEY_BITS = 63
# Cap the broadcast directory at about a million slots. Owner tasks stream their buckets, so a
# bucket that cannot be split further takes longer but needs no extra memory.
MAX_DEPTH = 20

_ENTRY_OVERHEAD = 64
# Compute slot sizes this many bits beyond the directory depth, so one pass covers several doublings.
_LOOK_AHEAD = 7


def _merge_duplicates(entries: pa.Table) -> pa.Table:
    """Deduplicate entries by text, keeping the row with the largest id and summing group sizes."""
    rows = entries["row"].combine_chunks()
    texts = rows.field("text").fill_null("")
    doc_ids = rows.field("doc_id").to_pylist()
    group_sizes = entries["group_size"].to_pylist()
    chains: dict[int, list[int]] = {}
    for new_idx, key in enumerate(entries["key"].to_pylist()):
        chain = chains.setdefault(key, [])
        for chain_pos, old_idx in enumerate(chain):
            if texts[old_idx].as_buffer().equals(texts[new_idx].as_buffer()):
                keep_new = doc_ids[new_idx] is not None and (
                    doc_ids[old_idx] is None or doc_ids[new_idx] > doc_ids[old_idx]
                )
                chain[chain_pos] = new_idx if keep_new else old_idx
                group_sizes[chain[chain_pos]] = (
                    group_sizes[old_idx] + group_sizes[new_idx]
                )
                break
        else:
            chain.append(new_idx)
    keep_indices = np.array(
        [idx for chain in chains.values() for idx in chain], np.int64
    )
    merged = {
        "key": entries["key"].take(keep_indices),
        "row": rows.take(keep_indices),
        "group_size": np.array(group_sizes, np.int64)[keep_indices],
        "chained": [len(chain) > 1 for chain in chains.values() for _ in chain],
    }
    return pa.table(merged, entries.schema)


def _combine_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge duplicates before the shuffle. A text repeated in every batch is emitted once per task."""
    carryover = []
    for batch in batches:
        merged = _merge_duplicates(pa.Table.from_batches([*carryover, batch]))
        in_current_batch = np.isin(merged["key"].to_numpy(), batch["key"].to_numpy())
        carryover_mask = in_current_batch & (merged["group_size"].to_numpy() > 1)
        carryover = merged.filter(carryover_mask).to_batches()
        yield from merged.filter(~carryover_mask).to_batches()
    yield from carryover


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a bucket's key-sorted entries, buffering only the last chain between batches."""
    pending_chain = []
    for batch in batches:
        merged = _merge_duplicates(pa.Table.from_batches([*pending_chain, batch]))
        keys = merged["key"].to_numpy()
        last_chain_start = np.searchsorted(keys, keys[-1])
        pending_chain = merged.slice(last_chain_start).to_batches()
        yield from merged.slice(0, last_chain_start).to_batches()
    yield from pending_chain


@dataclass(frozen=True)
class Bucket:
    """The range of keys whose first ``depth`` bits equal ``prefix``, and its data folder, if any."""

    depth: int = 0
    prefix: int = 0
    folder: str | None = None

    def slots(self, depth: int) -> slice:
        """Return this bucket's slot range in a directory of ``depth`` bits."""
        return slice(
            self.prefix << (depth - self.depth),
            (self.prefix + 1) << (depth - self.depth),
        )


def _split(
    bucket: Bucket, slot_bytes: np.ndarray, depth: int, capacity: int
) -> Iterator[Bucket]:
    """Split a bucket recursively until each part fits in ``capacity`` or reaches ``depth``."""
    if bucket.depth == depth or slot_bytes[bucket.slots(depth)].sum() <= capacity:
        yield bucket
        return
    for bit in (0, 1):
        yield from _split(
            Bucket(bucket.depth + 1, 2 * bucket.prefix + bit),
            slot_bytes,
            depth,
            capacity,
        )


class TextIndex:
    """An incremental index that retains one row for each distinct document text.

    Texts are compared bytewise, with null treated as empty. Among duplicates, the row with the
    largest ``doc_id`` is retained. Null ids rank lowest, and only one row is retained on a tie.
    All document columns are stored, whatever their names, and every batch must have the same schema.

    Buckets are copy-on-write: each batch writes new folders and then commits a new directory, so an
    interrupted ``add`` leaves the index unchanged. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        """Open the index at ``path``, or by default a temporary one scoped to the application."""
        self._spark, self._capacity = spark, bucket_bytes
        self._path = path or scratch_folder(spark, "text-index")
        self._directory = MetadataLog(spark, f"{self._path}/directory")
        metadata = self._directory.latest() or {}
        self._key_bits = metadata.get("key_bits", key_bits)
        self._schema = StructType.fromJson(metadata["schema"]) if metadata else None
        self.buckets = [Bucket(*bucket) for bucket in metadata.get("buckets", [()])]

    def add(self, documents: DataFrame) -> "TextIndex":
        """Insert a batch of documents, reading and rewriting only the affected buckets."""
        rows = documents.withColumn("text", col("text").cast("string"))
        entries = rows.select(
            self._key(text_or_empty()).alias("key"),
            struct("*").alias("row"),
            lit(1).cast("long").alias("group_size"),
            lit(False).alias("chained"),
        )
        key_sizes = self._sizes(entries)
        entries = entries.mapInArrow(_combine_map_side, entries.schema.toNullable())

        depth = _global_depth(self.buckets)
        slot_bytes = self._loads(key_sizes, depth)
        affected_buckets = [
            bucket for bucket in self.buckets if slot_bytes[bucket.slots(depth)].any()
        ]
        buckets = [
            bucket
            for bucket in self.buckets
            if not slot_bytes[bucket.slots(depth)].any()
        ]
        if any(bucket.folder for bucket in affected_buckets):
            existing_entries = self._entries(affected_buckets)
            entries = entries.unionByName(existing_entries)
            key_sizes = key_sizes.union(self._sizes(existing_entries)).distinct()
        if affected_buckets:
            buckets += self._write(
                entries, *self._split_overfull(affected_buckets, key_sizes)
            )

        self._directory.add(
            key_bits=self._key_bits,
            schema=entries.schema.jsonValue(),
            buckets=[astuple(bucket) for bucket in buckets],
        )
        self.buckets, self._schema = buckets, entries.schema
        return self

    def documents(self) -> DataFrame:
        """Return the deduplicated documents: one row per distinct text, with all columns."""
        return self._entries(self.buckets).select("row.*")

    def groups_of(self, documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for already indexed rows.

        ``kept`` is true if the row has the retained id, so duplicate rows get the same value.
        ``extra_cols`` are appended to the output. Hash collisions are flagged at write time, so
        only texts with colliding keys are shuffled and compared again. Unique texts need no lookup
        entry, and hot keys are salted.
        """
        entries = self._entries(self.buckets)
        group_cols = ["key", col("row.doc_id").alias("keep_id"), "group_size"]
        chained = entries.where("chained")
        duplicated = entries.where("not chained and group_size > 1")
        groups = chained.select(
            *group_cols, text_or_empty("row.text").alias("text")
        ).unionByName(duplicated.select(*group_cols), allowMissingColumns=True)
        row = struct("doc_id", *extra_cols).alias("row")
        key = self._key(text_or_empty()).alias("key")
        rows = documents.select(row, key, text_or_empty().alias("text"))
        collisions = broadcast_if_small(chained.select("key", "chained").distinct())
        rows = rows.join(collisions, "key", "left")
        rows = rows.select(
            "row", "key", when(col("chained"), col("text")).alias("text")
        )
        weighted_groups = materialize_for_shuffle(
            groups.withColumn("rows", col("group_size"))
        )
        joined = lookup(
            rows, weighted_groups, ["key", "text"], "rows", how="left"
        ).fillna(1, "group_size")
        joined = joined.withColumn("keep_id", coalesce("keep_id", "row.doc_id"))

        field_names = rows.schema["row"].dataType.names
        doc_id, *extra_fields = (col("row")[name].alias(name) for name in field_names)
        is_kept = col("row.doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return joined.select(doc_id, "keep_id", "group_size", is_kept, *extra_fields)

    def _key(self, text: Column) -> Column:
        return shiftrightunsigned(xxhash64(text), 64 - self._key_bits)

    def _slot(self, depth: int) -> Column:
        return shiftright("key", self._key_bits - depth).alias("slot")

    def _entries(self, buckets: list[Bucket]) -> DataFrame:
        if self._schema is None:
            raise LookupError(f"Nothing has been added to the index at {self._path}")
        folders = [
            f"{self._path}/{bucket.folder}" for bucket in buckets if bucket.folder
        ]
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _sizes(self, entries: DataFrame) -> DataFrame:
        """Estimate bytes per key. Duplicates count once, since no split could separate them."""
        size = octet_length(text_or_empty("row.text")) + _ENTRY_OVERHEAD
        return materialize(entries.select("key", size.alias("size")).distinct())

    def _loads(self, key_sizes: DataFrame, depth: int) -> np.ndarray:
        """Return the total bytes in each slot of a directory of ``depth`` bits."""
        totals = (
            key_sizes.groupBy(self._slot(depth))
            .agg(F.sum("size").alias("size"))
            .toArrow()
        )
        slot_bytes = np.zeros(1 << depth, np.int64)
        slot_bytes[totals["slot"].to_numpy()] = totals["size"].to_numpy()
        return slot_bytes

    def _split_overfull(
        self, buckets: list[Bucket], key_sizes: DataFrame
    ) -> tuple[list[Bucket], list[Bucket]]:
        """Split buckets that exceed capacity and return the (non-empty, empty) bucket lists."""
        max_depth = min(MAX_DEPTH, self._key_bits)
        while True:
            depth = min(_global_depth(buckets) + _LOOK_AHEAD, max_depth)
            slot_bytes = self._loads(key_sizes, depth)
            splits = (
                _split(bucket, slot_bytes, depth, self._capacity) for bucket in buckets
            )
            buckets = [child for children in splits for child in children]
            if depth == max_depth or slot_bytes.max() <= self._capacity:
                has_data = {
                    bucket: slot_bytes[bucket.slots(depth)].any() for bucket in buckets
                }
                return [b for b in buckets if has_data[b]], [
                    b for b in buckets if not has_data[b]
                ]

    def _write(
        self, entries: DataFrame, non_empty: list[Bucket], empty: list[Bucket]
    ) -> list[Bucket]:
        """Partition entries by bucket, deduplicate them and write one folder per non-empty bucket."""
        depth = _global_depth(non_empty)
        partition_ids = np.zeros(1 << depth, np.int32)
        for partition_id, bucket in enumerate(non_empty):
            partition_ids[bucket.slots(depth)] = partition_id
        directory = pa.table(
            {"slot": np.arange(len(partition_ids)), "owner": partition_ids}
        )
        routed = entries.select("*", self._slot(depth))
        routed = routed.join(broadcast(self._spark.createDataFrame(directory)), "slot")
        partitioned = routed.repartitionById(len(non_empty), col("owner")).select(
            *entries.columns
        )
        merged = partitioned.sortWithinPartitions("key").mapInArrow(
            _own, entries.schema
        )

        folder = f"buckets/{uuid.uuid4().hex}"
        writer = merged.withColumn("owner", spark_partition_id()).write.partitionBy(
            "owner"
        )
        writer.parquet(f"{self._path}/{folder}", compression="zstd")
        written = (
            Bucket(b.depth, b.prefix, f"{folder}/owner={i}")
            for i, b in enumerate(non_empty)
        )
        return [*written, *empty]


def _global_depth(buckets: list[Bucket]) -> int:
    """Return the directory depth needed to address these buckets. Each extra bit doubles its size."""
    return max(bucket.depth for bucket in buckets)
