"""Row-level diff counts between a new build of the marts and the build it replaces."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, StructType

from beatmart.functions.rates import total
from beatmart.operators.columns import union_batches
from beatmart.operators.dimensions import find_changed_ids, remap_fact_ids
from beatmart.plans.dimensions import FACT_DIMENSIONS


def _members(marts: Mapping[str, DataFrame]) -> DataFrame:
    return union_batches(*(dim.members(marts[dim.name]) for dim in FACT_DIMENSIONS))


def _canonicalize_for_json(value: Column, data_type: DataType) -> Column:
    """Normalize values so that they serialize to the same JSON if and only if they are equal."""
    match data_type.typeName():
        case "struct":
            fields = (
                _canonicalize_for_json(value[field.name], field.dataType)
                for field in data_type
            )
            indexed_fields = (
                field.alias(str(index)) for index, field in enumerate(fields)
            )
            return when(value.isNotNull(), struct(*indexed_fields))
        case "array":
            return transform(
                value, lambda item: _canonicalize_for_json(item, data_type.elementType)
            )
        case "float" | "double":
            # Adding zero normalizes -0.0 to 0.0.
            return value + 0.0
        case "string":
            return value.cast("binary")
        case "timestamp":
            return unix_micros(value)
        case "timestamp_ntz":
            return value.cast("string")
    return value


def _row_digest(schema: StructType) -> Column:
    """Hash all of a row's values with SHA-256, truncated to the first 128 bits."""
    row_json = to_json(_canonicalize_for_json(struct(*schema.names), schema))
    return unhex(substring(sha2(row_json, 256), 1, 32)).alias("_digest")


def _hash_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    df = before.withColumn("_is_new", lit(False))
    df = df.unionByName(after.withColumn("_is_new", lit(True)))
    return df.select(_row_digest(df.drop("_is_new").schema), "_is_new")


def _count_digests(digests: DataFrame, *by: str) -> DataFrame:
    is_new = col("_is_new")
    return digests.groupBy(*by, "_digest").agg(
        count_if(~is_new).alias("_before"), count_if(is_new).alias("_after")
    )


def _diff_aggregates() -> list[Column]:
    return [
        total("_before").alias("rows_before"),
        total("_after").alias("rows_after"),
        total(least("_before", "_after")).alias("unchanged"),
    ]


def _compare_mart(model: str, before: DataFrame, after: DataFrame) -> DataFrame:
    return _count_digests(_hash_rows(before, after)).agg(
        lit(model).alias("model"), *_diff_aggregates()
    )


def _compare_marts_batched(
    models: list[str], before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare several marts as ``_compare_mart`` does, sharing the same two shuffles."""
    digests = (
        _hash_rows(before[model], after[model]).withColumn("_mart", lit(mart_id))
        for mart_id, model in enumerate(models)
    )
    counts = _count_digests(union_batches(*digests), "_mart")
    # Ensure that a mart that is empty in both builds still gets a result row.
    mart_ids = counts.sparkSession.range(len(models), numPartitions=1)
    counts = union_batches(
        counts, mart_ids.select(col("id").cast("int").alias("_mart"))
    )
    return counts.groupBy(lit(models)[col("_mart")].alias("model")).agg(
        *_diff_aggregates()
    )


def compare_builds(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each mart's rows in both builds, and those ``unchanged``, ``removed`` and ``added``.

    An updated row counts as both removed and added. The previous build's searches are first
    remapped to the new dimension ids, so renumbering a dimension does not mark them as changed.

    Rows and geometries are wide, so only row digests are shuffled. Across a billion rows, the
    probability of a hash collision is below 1e-20.
    """
    id_mapping = find_changed_ids(_members(before), _members(after))
    remapped_searches = remap_fact_ids(
        before["fact_stop_search"], id_mapping, FACT_DIMENSIONS
    )
    # Compare the large search fact table separately to avoid shuffling a mart id with every row.
    other_models = [model for model in after if model != "fact_stop_search"]
    diff = union_batches(
        _compare_mart("fact_stop_search", remapped_searches, after["fact_stop_search"]),
        _compare_marts_batched(other_models, before, after),
    )
    unchanged = col("unchanged")
    return diff.withColumns(
        {
            "removed": col("rows_before") - unchanged,
            "added": col("rows_after") - unchanged,
        }
    )
