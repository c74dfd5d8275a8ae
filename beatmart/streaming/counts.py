"""Running counts over the search stream.

Searches can arrive months late and must still be counted, so these streams use no watermark.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from beatmart.functions.periods import calendar_date, month_label, month_start
from beatmart.functions.rates import total
from beatmart.operators.columns import select_non_null
from beatmart.operators.joins import broadcast_if_small, hint_sort_merge_join
from beatmart.plans.models import Models
from beatmart.plans.staging import is_arrest, type_searches, unpack_location
from beatmart.storage.merge_table import WITHDRAWN, MergeTable
from beatmart.storage.scratch import materialize
from beatmart.streaming.running import run_available_batches

TRAILING_DAYS = 7
BASELINE_WEEKS = 4
SURGE_MINIMUM = 5
SURGE_FACTOR = 3
_STREET_WEEK_KEY = ["street_id", "week_start"]


def area_month_counts(
    raw_searches_df: DataFrame, boundaries_df: DataFrame, target: str
) -> MergeTable:
    """Count streamed person searches by area and month, using the fact table's area assignment."""
    spark = raw_searches_df.sparkSession
    table = MergeTable(
        spark,
        f"{target}/counts",
        "lsoa_code string, search_month string, searches long, arrests long, "
        "last_loaded_at timestamp_ntz",
        keys=["lsoa_code", "search_month"],
        part=col("search_month"),
    )
    models = Models(spark, {"lsoa_raw": boundaries_df})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            models.place(batch_df)
            .groupBy("lsoa_code", month_start("search_date").alias("search_month"))
            .agg(
                F.sum("copies").alias("searches"),
                total(when(is_arrest(), col("copies"))).alias("arrests"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
            .withColumn("search_month", month_label("search_month"))
        )
        merge_functions = {"searches": F.sum, "arrests": F.sum, "last_loaded_at": F.max}
        table.accumulate(batch_id, counts_df, merge_functions)

    required_columns = [
        "location",
        "ode",
        "involved_person",
        "search_date",
        "outcome",
        "loaded_at",
    ]
    run_available_batches(
        type_searches(raw_searches_df).select(required_columns), target, process_batch
    )
    return table


def daily_force_counts(raw_searches_df: DataFrame, target: str) -> MergeTable:
    """Maintain daily and trailing seven-day search counts for each force.

    Each batch is pre-aggregated by force and day before being exploded over the seven-day window.
    """
    valid_df = select_non_null(
        type_searches(raw_searches_df), ["force_name", "search_date"], "outcome"
    )
    day = calendar_date("search_date").alias("day")
    count_columns = ["day_searches", "week_searches", "week_arrests"]
    table = MergeTable(
        raw_searches_df.sparkSession,
        f"{target}/counts",
        "force_name string, search_day date, "
        + ", ".join(f"{name} long" for name in count_columns),
        keys=["force_name", "search_day"],
        part=year("search_day"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        day_offset = col("days_later")
        search_count = col("searches")
        counts_df = (
            batch_df.groupBy("force_name", "day")
            .agg(count("*").alias("searches"), count_if("arrest").alias("arrests"))
            .withColumn("days_later", explode(sequence(lit(0), lit(TRAILING_DAYS - 1))))
            .groupBy("force_name", date_add("day", day_offset).alias("search_day"))
            .agg(
                total(when(day_offset == 0, search_count)).alias("day_searches"),
                F.sum(search_count).alias("week_searches"),
                F.sum("arrests").alias("week_arrests"),
            )
        )
        table.accumulate(batch_id, counts_df, dict.fromkeys(count_columns, F.sum))

    run_available_batches(
        valid_df.select("force_name", day, is_arrest().alias("arrest")),
        target,
        process_batch,
    )
    return table


def _detect_surges(counts_df: DataFrame) -> DataFrame:
    """Add ``baseline`` to weeks that reach ``SURGE_MINIMUM`` and flag non-surges for deletion."""
    search_count = col("searches")
    street_window = Window.partitionBy("street_id").orderBy(unix_date("week_start"))
    baseline_total = F.sum(search_count).over(
        street_window.rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    # Counts only increase, so a week below the minimum has no existing alert to delete.
    return (
        counts_df.withColumn(
            "baseline", coalesce(baseline_total, lit(0)) / BASELINE_WEEKS
        )
        .where(search_count >= SURGE_MINIMUM)
        .withColumn(WITHDRAWN, search_count < SURGE_FACTOR * col("baseline"))
    )


def _get_offset_street_weeks(
    counts_df: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Return each street-week key shifted by ``start_offset`` to ``end_offset`` weeks inclusive."""
    offsets_df = counts_df.withColumn(
        "shift", explode(sequence(lit(start_offset), lit(end_offset)))
    )
    week_start = date_add("week_start", 7 * col("shift")).alias("week_start")
    return offsets_df.select("street_id", week_start)


def street_surges(raw_searches_df: DataFrame, target: str) -> MergeTable:
    """Maintain alerts for weeks in which a street's search count surges above its baseline.

    Weekly counts are stored in a separate table. When a batch changes a week's count, that week
    and the next four are re-evaluated, which may insert, update or delete their alerts.
    """
    spark = raw_searches_df.sparkSession
    month = month_start("week_start")
    schema = "street_id long, week_start date, searches long"
    weekly_table = MergeTable(spark, f"{target}/weeks", schema, _STREET_WEEK_KEY, month)
    alerts_table = MergeTable(
        spark,
        f"{target}/alerts",
        f"{schema}, baseline double",
        _STREET_WEEK_KEY,
        year("week_start"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(_STREET_WEEK_KEY).agg(count("*").alias("searches"))
        if alerts_table.is_new():
            weekly_table.accumulate(batch_id, counts_df, {"searches": F.sum})
            alerts_table.upsert(batch_id, _detect_surges(weekly_table.read()))
            return
        counts_df = materialize(counts_df)
        weekly_table.accumulate(batch_id, counts_df, {"searches": F.sum})
        partitions = weekly_table.parts_of(
            _get_offset_street_weeks(counts_df, -BASELINE_WEEKS, BASELINE_WEEKS)
        )
        streets_df = broadcast_if_small(counts_df.select("street_id").distinct())
        evaluated_df = _detect_surges(
            weekly_table.read(partitions).join(streets_df, "street_id", "left_semi")
        )
        affected_weeks_df = hint_sort_merge_join(
            _get_offset_street_weeks(counts_df, 0, BASELINE_WEEKS)
        )
        alerts_table.upsert(
            batch_id,
            evaluated_df.join(affected_weeks_df, _STREET_WEEK_KEY, "left_semi"),
        )

    searches_df = unpack_location(type_searches(raw_searches_df))
    week_start = trunc(calendar_date("search_date"), "week")
    run_available_batches(
        select_non_null(
            searches_df.withColumn("week_start", week_start), _STREET_WEEK_KEY
        ),
        target,
        process_batch,
    )
    return alerts_table
