"""Load audits: log reconciliation, reporting gaps and volume anomalies.

Every window is partitioned by force and runs over one row per month.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lag,
    lead,
    median,
    try_divide,
    when,
)

from beatmart.loads.searches import work_grid
from beatmart.sources.load_log import search_entries
from beatmart.sources.tables import UNIT_KEY

# Scale factor and standard outlier threshold for Iglewicz and Hoaglin's modified z-score.
_MAD_TO_SIGMA = 0.6745
_OUTLIER_SCORE = 3.5


def _count_rows_per_unit(searches: DataFrame, output_col: str) -> DataFrame:
    return searches.groupBy(UNIT_KEY).agg(count("*").alias(output_col))


def reconcile_load_log(raw_searches: DataFrame, load_log: DataFrame) -> DataFrame:
    """Reconcile the log with raw rows per force-month to find missing, unlogged and duplicate loads."""
    logged = (
        search_entries(load_log)
        .groupBy(UNIT_KEY)
        .agg(
            count("*").alias("log_entries"), F.max("logged_at").alias("last_logged_at")
        )
    )
    loads = raw_searches.groupBy(*UNIT_KEY, "loaded_at").count()
    loaded = loads.groupBy(UNIT_KEY).agg(
        F.sum("count").alias("raw_rows"), count("*").alias("loads")
    )
    status = (
        when(col("raw_rows") == 0, "no_rows")
        .when(col("log_entries") == 0, "not_logged")
        .when(col("loads") > 1, "reloaded")
        .otherwise("ok")
    )
    count_cols = ["log_entries", "raw_rows", "loads"]
    force_months = (
        logged.join(loaded, UNIT_KEY, "full")
        .dropna(subset=UNIT_KEY)
        .fillna(0, count_cols)
    )
    return force_months.select(
        *UNIT_KEY, *count_cols, "last_logged_at", status.alias("status")
    )


def reporting_gaps(
    raw_searches: DataFrame, forces: DataFrame, start_month: str, run_date: date
) -> DataFrame:
    """Find consecutive months without searches per listed force, with the prior month's row count."""
    window = Window.partitionBy("force_name").orderBy("batch_month")
    force_months = (
        work_grid(forces, start_month, run_date)
        .join(_count_rows_per_unit(raw_searches, "rows"), UNIT_KEY, "left")
        .withColumns(
            {
                "months_reported": count("rows").over(window),
                "rows_before": lag("rows").over(window),
                "is_latest": lead("batch_month").over(window).isNull(),
            }
        )
    )
    return (
        force_months.where(col("rows").isNull())
        .groupBy("force_name", "months_reported")
        .agg(
            F.min("batch_month").alias("first_month"),
            F.max("batch_month").alias("last_month"),
            count("*").alias("missing_months"),
            bool_or("is_latest").alias("ongoing"),
            F.max("rows_before").alias("rows_before"),
        )
        .drop("months_reported")
    )


def batch_volume_anomalies(raw_searches: DataFrame) -> DataFrame:
    """Score each force-month's row count against the force's median using a modified z-score."""
    window = Window.partitionBy("force_name")
    residual = col("row_count") - col("median_rows")
    score = col("score")
    verdict = when(score > _OUTLIER_SCORE, "high").when(score < -_OUTLIER_SCORE, "low")
    return (
        _count_rows_per_unit(
            raw_searches.where(col("force_name").isNotNull()), "row_count"
        )
        .withColumn("median_rows", median("row_count").over(window))
        .withColumn("deviation", median(F.abs(residual)).over(window))
        .withColumn("score", try_divide(_MAD_TO_SIGMA * residual, "deviation"))
        .withColumn("verdict", verdict.otherwise("usual"))
    )
