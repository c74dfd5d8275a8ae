"""Row numbering and ranking without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from beatmart.operators.joins import lookup
from beatmart.storage.scratch import materialize

# Bands per natural-log unit. The range of a double allows about 45,000 bands in total.
_BANDS_PER_LOG = 64


def exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    """Sum a column over the rows preceding the current row in an ordered window."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(running_window) - col(value_col)


def with_row_number(
    df: DataFrame, by: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size.

    After range partitioning, each partition numbers its own rows and offsets them by the group's
    row count in the preceding partitions.
    """
    partitioned = df.repartitionByRange(by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    offset = exclusive_running_sum(
        "count", Window.partitionBy(by).orderBy("_slice")
    ).alias("_earlier")
    offsets = partitioned.groupBy(by, "_slice").count().select(by, "_slice", offset)
    local_row_number = F.row_number().over(
        Window.partitionBy(by, "_slice").orderBy(*order_by)
    )
    numbered = partitioned.join(offsets, [by, "_slice"]).withColumn(
        output_col, col("_earlier") + local_row_number
    )
    return numbered.select(*df.columns, output_col)


def with_rank_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add per-group counts of rows with a greater value (``higher``) and any value (``ranked``).

    Both are null for null values. Ties are aggregated before sorting, and the distinct values are
    sorted within narrow logarithmic bands, so only the band totals go through a single task. The
    input is read twice and should be materialized. The ``by`` columns must not contain nulls.
    """
    band = floor(signum(value_col) * log1p(F.abs(value_col)) * _BANDS_PER_LOG)
    value_counts = (
        df.groupBy(*by, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", band)
    )
    group_window = Window.partitionBy(*by)
    bands = (
        value_counts.groupBy(*by, "_band")
        .agg(F.sum(when(col(value_col).isNotNull(), col("_rows"))).alias("_band_rows"))
        .select(
            *by,
            "_band",
            exclusive_running_sum(
                "_band_rows", group_window.orderBy(desc("_band"))
            ).alias("_above"),
            F.sum("_band_rows").over(group_window).alias("ranked"),
        )
    )
    higher_in_band = exclusive_running_sum(
        "_rows", Window.partitionBy(*by, "_band").orderBy(desc(value_col))
    )
    rank_counts = value_counts.join(bands, [*by, "_band"], "left").select(
        *by,
        value_col,
        "_rows",
        (col("_above") + higher_in_band).alias("higher"),
        "ranked",
    )
    return lookup(df, rank_counts, [*by, value_col], "_rows")


def top_fraction(
    df: DataFrame, value_col: str, denominator: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the top ``1 / denominator`` of each group by value, including ties at the cutoff."""
    ranked = with_rank_counts(df, value_col, by)
    return ranked.where(col("higher") * denominator < col("ranked")).drop(
        "higher", "ranked"
    )


def consecutive_run_id(position: Column, by: Sequence[str]) -> Column:
    """Return an id per run of consecutive, distinct integer positions (gaps and islands)."""
    return position - F.row_number().over(Window.partitionBy(*by).orderBy(position))


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key. Tasks deduplicate before the shuffle, so hot keys are safe."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .where(col("_position") == 1)
        .drop("_position")
    )
