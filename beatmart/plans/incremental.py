"""Incremental refresh of the stored search fact table from new or changed loads."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, xxhash64
from pyspark.sql.types import StructType

from beatmart.operators.dimensions import (
    MEMBER_KEY,
    distinct_labels,
    find_changed_ids,
    remap_fact_ids,
)
from beatmart.operators.joins import (
    MaterializedFrame,
    broadcast_if_small,
    materialize_with_stats,
)
from beatmart.operators.spatial_join import ShapeIndex
from beatmart.plans import facts
from beatmart.plans.dimensions import (
    FACT_DIMENSIONS,
    dimension_tables,
    read_members,
    rebuilt_members,
)
from beatmart.plans.staging import type_searches
from beatmart.plans.warehouse import write_tables
from beatmart.session import run_concurrently
from beatmart.sources.tables import UNIT_KEY
from beatmart.storage.files import MetadataLog
from beatmart.storage.tables import inactive_slot, write_table

FIRST_STEP = 1
_LOAD_KEY_COLUMNS = [*UNIT_KEY, "loaded_at"]


def _load_key() -> Column:
    """Hash a row's unit key and ``loaded_at``, which together identify its load."""
    return xxhash64(
        *_LOAD_KEY_COLUMNS, *(col(name).isNull() for name in _LOAD_KEY_COLUMNS)
    )


class IncrementalFact:
    """Maintains ``fact_stop_search`` and its dimensions incrementally, matching a full rebuild.

    A ledger records each applied load, its row count and the ``step`` that applied it. A refresh
    spatially joins only the loads that are new or whose row count changed, and writes them to the
    fact table's next ``step`` partition. A stored row is visible only while its (load, step) pair
    is in the ledger, so old rows of a replaced or extended load are logically deleted without a
    rewrite.

    If dimension IDs change, existing partitions are remapped into the fact table's inactive slot,
    without repeating the spatial join. A metadata log entry, written last, commits the active
    slots, so an interrupted refresh is invisible to readers and safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._notes = MetadataLog(spark, f"{path}/_progress")

    def exists(self) -> bool:
        """Return whether at least one step has been committed."""
        return self._notes.latest() is not None

    def fact(self) -> DataFrame:
        """Read the fact table, including the ``step`` that added each row."""
        state = self._state()
        return self._fact(state, broadcast_if_small(self._ledger(state))).drop("load")

    def members(self) -> DataFrame:
        """Read the members of the stored dimensions."""
        return self._members(self._state())

    def refresh(self, raw_searches: DataFrame, areas: ShapeIndex) -> int:
        """Sync the stored tables with a full snapshot of raw searches; return the latest step."""
        state = self._notes.latest()
        step = state["step"] + 1 if state else FIRST_STEP
        searches = type_searches(raw_searches).withColumn("load", _load_key())
        ledger = self._next_ledger(state, step, searches)
        new_load_count = ledger.aggregates["new_loads"]
        is_append_only = (
            state is not None and ledger.rows - new_load_count == state["loads"]
        )
        if is_append_only and not new_load_count:
            return state["step"]

        new_load_keys = ledger.for_join(
            ledger.frame.where(col("step") == step).select("load")
        )
        new_searches = searches.join(new_load_keys, "load", "left_semi")
        # Removing a load may remove a label's last occurrence, which only a full scan can detect.
        labels = distinct_labels(
            new_searches if is_append_only else searches, FACT_DIMENSIONS
        )
        if is_append_only:
            labels = labels.union(self._members(state).select(MEMBER_KEY))
        members, locations = run_concurrently(
            self._spark,
            partial(rebuilt_members, labels),
            partial(facts.fact_places, new_searches),
        )
        dimension_slot = inactive_slot(state and state["dimension_side"])
        tables = {**dimension_tables(members), "ledger": ledger.frame}
        new_facts, _ = run_concurrently(
            self._spark,
            partial(facts.search_fact, new_searches, locations, areas, members, "load"),
            partial(
                write_tables,
                self._spark,
                tables,
                f"{self._path}/dimensions/{dimension_slot}",
            ),
        )
        self._notes.add(
            step=step,
            loads=ledger.rows,
            fact_side=self._store_step(state, step, new_facts, members, ledger),
            dimension_side=dimension_slot,
            schema=new_facts.schema.jsonValue(),
        )
        return step

    def _next_ledger(
        self, state: Mapping | None, step: int, searches: DataFrame
    ) -> MaterializedFrame:
        """Build the ledger of all loads in ``searches``. Unchanged loads keep their step."""
        loads = searches.groupBy("load", *_LOAD_KEY_COLUMNS).agg(
            count("*").alias("rows")
        )
        if state:
            applied_loads = self._ledger(state).select("load", "rows", "step")
            loads = loads.join(applied_loads, ["load", "rows"], "left").fillna(
                step, "step"
            )
        else:
            loads = loads.withColumn("step", lit(step))
        return materialize_with_stats(loads, new_loads=count_if(col("step") == step))

    def _store_step(
        self,
        state: Mapping | None,
        step: int,
        new_facts: DataFrame,
        members: MaterializedFrame,
        ledger: MaterializedFrame,
    ) -> str:
        """Write a step's rows, remapping earlier steps if IDs changed; return the slot used."""
        slot = state["fact_side"] if state else inactive_slot(None)
        id_changes = (
            find_changed_ids(self._members(state), members.frame) if state else None
        )
        if id_changes is None or id_changes.rows == 0:
            write_table(new_facts, f"{self._path}/fact/{slot}/step={step}")
            return slot
        remapped_facts = remap_fact_ids(
            self._fact(state, ledger.for_join()), id_changes, FACT_DIMENSIONS
        )
        all_facts = new_facts.withColumn("step", lit(step)).unionByName(remapped_facts)
        writer = all_facts.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("step").parquet(f"{self._path}/fact/{inactive_slot(slot)}")
        return inactive_slot(slot)

    def _state(self) -> Mapping:
        state = self._notes.latest()
        if state is None:
            raise FileNotFoundError(f"Nothing has been applied to {self._path} yet")
        return state

    def _fact(self, state: Mapping, ledger: DataFrame) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).add("step", "integer")
        stored_facts = self._spark.read.schema(schema).parquet(
            f"{self._path}/fact/{state['fact_side']}"
        )
        committed_facts = stored_facts.where(col("step") <= state["step"])
        visible_facts = committed_facts.join(
            ledger.select("load", "step"), ["load", "step"], "left_semi"
        )
        return visible_facts.select(stored_facts.columns)

    def _ledger(self, state: Mapping) -> DataFrame:
        return self._spark.read.parquet(
            f"{self._path}/dimensions/{state['dimension_side']}/ledger"
        )

    def _members(self, state: Mapping) -> DataFrame:
        return read_members(
            self._spark, f"{self._path}/dimensions/{state['dimension_side']}"
        )
