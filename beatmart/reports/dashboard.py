"""Pre-aggregated OLAP cube over the search fact table for dashboards."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    getbit,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from beatmart.functions.periods import quarter_label, quarter_number
from beatmart.functions.rates import total
from beatmart.operators.joins import MaterializedFrame, lookup, materialize_with_stats
from beatmart.plans.facts import count_facts, vehicle_flag
from beatmart.plans.models import Models
from beatmart.plans.staging import is_arrest
from beatmart.session import shuffle_partitions
from beatmart.storage.scratch import materialize

ATTRIBUTES = ("force_name", "search_quarter", "broad_sde", "search_object")
# Config key and default for the target number of searches per task when building per-area cubes.
SEARCHES_PER_TASK = ("spark.beatmart.cubeSearchesPerTask", "150000")
# String attributes and the integer ID columns that encode them while the cube is built.
_LABEL_IDS = {
    name: f"{name}_id" for name in ("force_name", "broad_sde", "search_object")
}


def _cube_partition_count(spark: SparkSession, num_searches: int) -> int:
    """Scale the partition count with the number of searches to keep per-task memory constant."""
    searches_per_task = int(spark.conf.get(*SEARCHES_PER_TASK))
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(num_searches / searches_per_task), min_partitions)


def _encode_label_combinations(models: Models) -> MaterializedFrame:
    """Return a ``combination`` ID and ``count`` per distinct force, ethnic band and search object.

    A label's ID is the lowest combination ID containing it, so null labels also get an ID.
    """
    counts = (
        models.searches.join(models.ethnic_bands, "sde", "left")
        .groupBy(*_LABEL_IDS)
        .count()
    )
    # Materialize so the non-deterministic IDs are not recomputed.
    combinations = materialize(
        counts.withColumn("combination", monotonically_increasing_id())
    )
    min_id = F.min("combination")
    label_ids = {
        key: min_id.over(Window.partitionBy(name)) for name, key in _LABEL_IDS.items()
    }
    return materialize_with_stats(
        combinations.withColumns(label_ids), searches=total("count")
    )


def _repartition_by_area(
    counts: DataFrame, combinations: MaterializedFrame
) -> DataFrame:
    """Repartition the counts by area and join the label IDs for each combination."""
    num_partitions = _cube_partition_count(
        counts.sparkSession, combinations.aggregates["searches"]
    )
    label_ids = combinations.for_join(
        combinations.frame.select("combination", *_LABEL_IDS.values())
    )
    # Only a broadcast join preserves the partitioning by area.
    if combinations.is_small:
        return counts.repartition(num_partitions, "lsoa_code").join(
            label_ids, "combination"
        )
    return counts.join(label_ids, "combination").repartition(
        num_partitions, "lsoa_code"
    )


def _with_labels(cube: DataFrame, combinations: MaterializedFrame) -> DataFrame:
    """Decode label IDs back into labels."""
    for name, key in _LABEL_IDS.items():
        labels = combinations.frame.select(col("combination").alias(key), name)
        cube = cube.join(combinations.for_join(labels), key, "left")
    return cube


def dashboard_cube(models: Models) -> DataFrame:
    """Build the cube over force, quarter, ethnic band and search object, with exact area counts.

    ``totalled`` is a grouping ID bitmask (8, 4, 2 and 1, in attribute order) that distinguishes
    rolled-up attributes from null values.

    ``cube`` with a distinct count would shuffle sixteen rows per input row. Instead, the counts are
    shuffled once by area, and each task builds and sums its per-area cubes. The partition count is
    explicit because Spark would size partitions from the rows before the sixteen-fold expansion.
    Labels are encoded as integers for the shuffle and decoded only in the final cube.
    """
    flags = {
        "arrests": is_arrest(),
        "finds": col("outcome_linked_to_object"),
        "vehicle_searches": vehicle_flag(col("search_type")),
    }
    facts = models.banded_facts(search_quarter=quarter_number("search_date"), **flags)
    combinations = _encode_label_combinations(models)
    encoded_facts = lookup(facts, combinations, list(_LABEL_IDS), "count")
    conditions = {name: col(name) for name in flags}
    counts = count_facts(encoded_facts, "combination", "search_quarter", **conditions)

    keys = [_LABEL_IDS.get(name, name) for name in ATTRIBUTES]
    grouping_ids = explode(sequence(lit(0), lit(2 ** len(keys) - 1)))
    grouping_cols = [
        when(getbit("totalled", lit(len(keys) - position)) == 0, col(key)).alias(key)
        for position, key in enumerate(keys, start=1)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("searches", *flags)]
    cube = (
        _repartition_by_area(counts, combinations)
        .withColumn("totalled", grouping_ids)
        .groupBy("lsoa_code", "totalled", *grouping_cols)
        .agg(*sum_exprs)
        .groupBy("totalled", *keys)
        .agg(*sum_exprs, count("*").alias("areas"))
        .withColumn("search_quarter", quarter_label(col("search_quarter")))
    )
    labelled = _with_labels(cube, combinations)
    return labelled.select("totalled", *ATTRIBUTES, "searches", *flags, "areas")
