"""Label dimensions whose surrogate keys are assigned in label sort order.

The members of all dimensions share one DataFrame of ``dimension``, ``label`` and ``label_id``,
so they can be extracted in a single pass over the events.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode,
    when,
)

from beatmart.functions.casts import is_not_blank
from beatmart.operators.columns import select_non_null
from beatmart.operators.joins import (
    MaterializedFrame,
    skew_aware_left_join,
    join_null_safe,
    materialize_with_stats,
)
from beatmart.operators.ranking import with_row_number

MEMBER_KEY = ["dimension", "label"]


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: its name, label and id columns, and membership filter."""

    name: str
    label: str
    key: str
    keeps: Literal["all", "not_null", "not_blank"] = "not_null"
    descending: bool = False

    def admits(self, label: Column) -> Column:
        """Return whether a label qualifies as a member."""
        if self.keeps == "not_blank":
            return is_not_blank(label)
        return label.isNotNull() if self.keeps == "not_null" else lit(True)

    def table(self, members: DataFrame) -> DataFrame:
        """Select this dimension's members, renamed to its label and key columns."""
        dim_members = members.where(col("dimension") == self.name)
        return dim_members.select("label", "label_id").toDF(self.label, self.key)

    def members(self, dim_df: DataFrame) -> DataFrame:
        """Convert a dimension table to the shared members schema; the inverse of ``table``."""
        return dim_df.select(
            lit(self.name).alias("dimension"),
            col(self.label).alias("label"),
            col(self.key).alias("label_id"),
        )


def label_counts(events: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return the ``dimension``, ``label`` and ``count`` of every member in the events."""
    label_array = array(*(dimension.label for dimension in dimensions))
    labels = events.select(posexplode(label_array).alias("number", "label"))
    names = [
        when((col("number") == index) & dimension.admits(col("label")), dimension.name)
        for index, dimension in enumerate(dimensions)
    ]
    counts = (
        labels.groupBy("number", "label")
        .count()
        .withColumn("dimension", coalesce(*names))
    )
    return select_non_null(counts, ["dimension"], "label", "count")


def distinct_labels(events: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return the distinct dimension members in the events."""
    return label_counts(events, dimensions).select(MEMBER_KEY)


def assign_label_ids(
    labels: DataFrame, descending: Sequence[str] = ()
) -> MaterializedFrame:
    """Add a 1-based ``label_id`` to distinct labels, in code point order with nulls last.

    Dimensions listed in ``descending`` are numbered in descending order.
    """
    materialized = materialize_with_stats(labels)
    label = col("label")
    order_by = [
        when(col("dimension").isin(list(descending)), label).desc_nulls_last(),
        label.asc_nulls_last(),
    ]
    if not materialized.is_small:
        return materialize_with_stats(
            with_row_number(materialized.frame, "dimension", order_by, "label_id")
        )
    row_number = F.row_number().over(Window.partitionBy("dimension").orderBy(*order_by))
    return materialize_with_stats(
        materialized.frame.withColumn("label_id", row_number.cast("long"))
    )


def build_members(
    events: DataFrame, dimensions: Sequence[Dimension]
) -> MaterializedFrame:
    """Extract the members of all dimensions and assign their surrogate keys."""
    descending = [dimension.name for dimension in dimensions if dimension.descending]
    return assign_label_ids(distinct_labels(events, dimensions), descending)


def _join_dimension(
    df: DataFrame,
    all_dims: MaterializedFrame,
    dim_df: DataFrame,
    key: str,
    keys_df: DataFrame,
) -> DataFrame:
    """Left-join one dimension, measuring its size separately unless ``all_dims`` can be broadcast."""
    if all_dims.is_small:
        return df.join(all_dims.for_join(dim_df), key, "left")
    return skew_aware_left_join(df, dim_df, key, keys_df)


def with_dimension_ids(
    events: DataFrame, members: MaterializedFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add each dimension's id to the events; null or unknown labels get a null id.

    The events are shuffled only when a dimension is itself too large to broadcast, in which case
    its hot keys are salted.
    """
    result = events
    for dim in dimensions:
        result = _join_dimension(
            result, members, dim.table(members.frame), dim.label, events
        )
    return result


def find_changed_ids(previous: DataFrame, members: DataFrame) -> MaterializedFrame:
    """Return the old ``label_id`` and the ``new_id`` of ``previous`` members whose id changed.

    Removed members get a negative id, which cannot collide with any other member's.
    """
    current = members.withColumnRenamed("label_id", "new_id")
    joined = join_null_safe(previous, current, MEMBER_KEY, "left")
    joined = joined.withColumn("new_id", coalesce("new_id", -col("label_id")))
    changed = joined.where(col("label_id") != col("new_id")).drop("label")
    return materialize_with_stats(changed, dimensions=collect_set("dimension"))


def remap_fact_ids(
    facts: DataFrame, id_changes: MaterializedFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Apply the result of ``find_changed_ids`` to facts, joining only dimensions with changes."""
    remapped = facts
    for dimension in dimensions:
        if dimension.name in id_changes.aggregates["dimensions"]:
            dim_changes = id_changes.frame.where(col("dimension") == dimension.name)
            id_mapping = dim_changes.select(
                col("label_id").alias(dimension.key), "new_id"
            )
            joined = _join_dimension(
                remapped, id_changes, id_mapping, dimension.key, facts
            )
            new_id = coalesce("new_id", dimension.key)
            remapped = joined.withColumn(dimension.key, new_id).select(facts.columns)
    return remapped
