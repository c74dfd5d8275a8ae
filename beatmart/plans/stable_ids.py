"""Insert-only dimension updates that keep existing surrogate keys stable."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from beatmart.operators.dimensions import MEMBER_KEY, distinct_labels, assign_label_ids
from beatmart.operators.joins import (
    MaterializedFrame,
    join_null_safe,
    materialize_with_stats,
)
from beatmart.plans.dimensions import (
    FACT_DIMENSIONS,
    SDE_TABLES,
    dimension_tables,
    read_members,
    rebuilt_members,
)
from beatmart.plans.models import Models
from beatmart.plans.staging import type_searches
from beatmart.plans.warehouse import write_tables
from beatmart.session import run_concurrently
from beatmart.storage.files import exists
from beatmart.storage.scratch import materialize
from beatmart.storage.tables import write_table


def build_if_absent(folder: str, models: Models) -> None:
    """Write the dimension tables to ``folder`` unless a complete set already exists."""
    success_markers = (
        f"{folder}/{dimension.name}/_SUCCESS" for dimension in FACT_DIMENSIONS
    )
    if not all(exists(models.spark, marker) for marker in success_markers):
        write_tables(models.spark, dimension_tables(models.members), folder)


def _insert_members(new: MaterializedFrame, folder: str) -> None:
    """Append members to the stored dimensions. If interrupted, a rerun picks up any missed."""
    spark = new.frame.sparkSession
    tables = dimension_tables(new)

    def append_members(name: str) -> None:
        tables[name].write.mode("append").parquet(f"{folder}/{name}")

    run_concurrently(
        spark,
        *(partial(append_members, dimension.name) for dimension in FACT_DIMENSIONS),
    )
    source_name, copy_name = SDE_TABLES
    ethnicities = spark.read.schema(tables[source_name].schema).parquet(
        f"{folder}/{source_name}"
    )
    write_table(ethnicities, f"{folder}/{copy_name}")


def merge_dimension_labels(folder: str, raw_searches: DataFrame) -> DataFrame:
    """Insert new labels from the searches into the stored dimensions, preserving existing IDs.

    New IDs continue from each dimension's maximum ID. The returned report compares each
    ``stable_id`` with the ``rebuilt_id`` that a full rebuild would assign, and flags existing
    members as ``shifted`` if a rebuild would change their ID in the fact table.
    """
    spark = raw_searches.sparkSession
    existing = materialize(read_members(spark, folder))
    incoming = distinct_labels(type_searches(raw_searches), FACT_DIMENSIONS)
    max_ids = existing.groupBy("dimension").agg(F.max("label_id").alias("greatest"))
    new_labels = assign_label_ids(
        join_null_safe(incoming, existing, MEMBER_KEY, "left_anti")
    )
    new = materialize_with_stats(
        new_labels.frame.join(max_ids, "dimension", "left").select(
            *MEMBER_KEY,
            (col("label_id") + coalesce("greatest", lit(0))).alias("label_id"),
        )
    )
    members = existing.withColumn("is_new", lit(False)).union(
        new.frame.withColumn("is_new", lit(True))
    )
    rebuilt, _ = run_concurrently(
        spark, partial(rebuilt_members, members), partial(_insert_members, new, folder)
    )
    report = join_null_safe(
        members.withColumnRenamed("label_id", "stable_id"),
        rebuilt.frame.withColumnRenamed("label_id", "rebuilt_id"),
        MEMBER_KEY,
    )
    id_would_change = ~col("is_new") & (col("stable_id") != col("rebuilt_id"))
    return report.withColumn("shifted", id_would_change)
