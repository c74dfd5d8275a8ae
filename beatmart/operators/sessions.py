"""Sessionization: merging timestamps or intervals separated by short gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from beatmart.functions.periods import interval, period_number


def merge_intervals(
    df: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing ``sum_cols``.

    Intervals that start in the same period of length ``gap`` always merge. Pre-aggregating them
    limits the window to one row per period, regardless of how many rows a key has.
    """
    aggregates = [F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)]
    aggregates += [F.sum(name).alias(name) for name in sum_cols]
    periods = df.groupBy(*by, period_number(start_col, gap).alias("_period")).agg(
        *aggregates
    )

    window = Window.partitionBy(*by).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = count_if("_starts").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        periods.withColumn("_starts", col(start_col) > previous_max_end + interval(gap))
        .withColumn("_span", session_id)
        .groupBy(*by, "_span")
        .agg(*aggregates)
        .drop("_span")
    )
