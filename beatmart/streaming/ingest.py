"""Streaming ingestion of raw search records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit

from beatmart.operators.columns import union_batches
from beatmart.operators.joins import broadcast_if_small
from beatmart.session import run_concurrently
from beatmart.sources.search_answers import (
    with_chunk_stats,
    infer_record_keys,
    explode_records,
)
from beatmart.sources.tables import UNIT_KEY
from beatmart.storage.merge_table import PartitionedTable
from beatmart.storage.raw_table import RawTable
from beatmart.streaming.running import MICRO_BATCH, run_available_batches, add_batch_id


class ChunkLoader:
    """Ingests response chunks from the search service as they arrive.

    ``searches`` stores the records of accepted chunks, ``accepted`` stores their chunk IDs, and
    ``quarantine`` stores rejected chunks in full. Each micro-batch overwrites its own partition
    in all three tables, so replays are idempotent.
    """

    def __init__(self, fetches_df: DataFrame, target: str):
        self._fetches = fetches_df
        self._target = target
        self.searches, self.accepted, self.quarantine = (
            RawTable(
                fetches_df.sparkSession,
                f"{target}/{name}",
                [MICRO_BATCH],
                clustered=False,
            )
            for name in ("searches", "accepted", "quarantine")
        )
        for table in (self.searches, self.accepted, self.quarantine):
            table.add_columns(fetches_df.select("fetch_id").schema)

    def run(self, chunks_df: DataFrame) -> None:
        """Deduplicate and load chunks. State never expires, so duplicates may arrive at any time."""
        run_available_batches(
            chunks_df.dropDuplicates(["chunk_id"]), self._target, self._load
        )

    def report(self) -> DataFrame:
        """Count accepted chunks, rejected chunks and stored rows per fetch in the output tables."""
        tables = {
            "accepted_chunks": self.accepted,
            "rejected_chunks": self.quarantine,
            "stored_rows": self.searches,
        }
        tagged_df = union_batches(
            *(
                t.read().select("fetch_id", lit(name).alias("tally"))
                for name, t in tables.items()
            )
        )
        count_exprs = (count_if(col("tally") == name).alias(name) for name in tables)
        counts_df = tagged_df.groupBy("fetch_id").agg(*count_exprs)
        return counts_df.join(self._fetches, "fetch_id", "left").select(
            "fetch_id", *UNIT_KEY, *tables
        )

    def _load(self, chunks_df: DataFrame, batch_id: int) -> None:
        fetches_df = self._fetches.select("fetch_id", *UNIT_KEY, "http_status")
        # The chunk bodies were just shuffled, so lost cache blocks are cheap to recompute.
        enriched_df = with_chunk_stats(
            chunks_df.join(fetches_df, "fetch_id", "left")
        ).persist()
        try:
            self._store(add_batch_id(enriched_df, batch_id))
        finally:
            enriched_df.unpersist()

    def _store(self, enriched_df: DataFrame) -> None:
        is_valid = col("http_status").eqNullSafe(200) & col("record_count").isNotNull()
        valid_df = enriched_df.where(is_valid)
        invalid_df = enriched_df.where(~is_valid)
        records_df = explode_records(
            valid_df.select(*UNIT_KEY, "fetch_id", MICRO_BATCH, "body"),
            *infer_record_keys(valid_df),
        )
        chunk_columns = ["fetch_id", "chunk_id", "landed_at", MICRO_BATCH]
        run_concurrently(
            enriched_df.sparkSession,
            lambda: self.searches.replace_partitions(records_df),
            lambda: self.accepted.replace_partitions(
                valid_df.select(*chunk_columns, "record_count")
            ),
            lambda: self.quarantine.replace_partitions(
                invalid_df.select(*chunk_columns, "http_status", "body")
            ),
        )


def keep_latest_loads(searches_df: DataFrame, target: str) -> PartitionedTable:
    """Keep only each unit's latest load from a raw search stream, regardless of arrival order.

    The table is partitioned by unit (force and month), so a micro-batch reads and rewrites only
    the partitions it has rows for.
    """
    spark = searches_df.sparkSession
    partition_expr = concat_ws("-", *UNIT_KEY)
    table = PartitionedTable(
        spark, f"{target}/current", searches_df.schema, part=partition_expr
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = [] if table.is_new() else table.parts_of(batch_df)
        combined_df = table.read(partitions).unionByName(batch_df)
        latest_df = broadcast_if_small(
            combined_df.groupBy(UNIT_KEY).agg(F.max("loaded_at").alias("loaded_at"))
        )
        table.replace_parts(
            batch_id,
            partitions,
            combined_df.join(latest_df, [*UNIT_KEY, "loaded_at"], "left_semi"),
        )

    run_available_batches(
        searches_df.where(col("force_name").isNotNull()), target, process_batch
    )
    return table
