"""Search trends over time. Rows are aggregated before gap filling and window functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    weekday,
)

from beatmart.functions.periods import is_midnight, month_label, month_start
from beatmart.functions.rates import ratio, total
from beatmart.operators.columns import select_non_null

_HOURS_PER_WEEK = 7 * 24


def monthly_force_trend(searches: DataFrame) -> DataFrame:
    """Count searches by force and month, with prior-period counts and a rolling 12-month total."""
    counts = (
        select_non_null(searches, ["force_name", "search_date"])
        .groupBy("force_name", month_start("search_date").alias("month"))
        .agg(count("*").alias("searches"))
    )
    month_spine = sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    force_months = counts.groupBy("force_name").agg(
        month_spine.alias("months"),
        map_from_entries(collect_list(struct("month", "searches"))).alias("counts"),
    )
    month_window = Window.partitionBy("force_name").orderBy("month")
    previous_year = lag("searches", 12).over(month_window)
    return (
        force_months.withColumn("month", explode("months"))
        .select(
            "force_name",
            "month",
            coalesce(col("counts")[col("month")], lit(0)).alias("searches"),
        )
        .select(
            "force_name",
            month_label("month").alias("search_month"),
            "searches",
            lag("searches").over(month_window).alias("previous_month"),
            previous_year.alias("previous_year"),
            ratio("searches", previous_year).alias("year_ratio"),
            F.sum("searches")
            .over(month_window.rowsBetween(-11, 0))
            .alias("rolling_year"),
        )
    )


def hour_weekday_profile(searches: DataFrame) -> DataFrame:
    """Count searches by force, weekday and hour; ``date_only`` flags midnight-only forces."""
    hour_of_week = weekday("search_date") * 24 + F.hour("search_date")
    force_profiles = (
        select_non_null(searches, ["force_name", "search_date"])
        .groupBy("force_name", hour_of_week.alias("hour"))
        .agg(
            count("*").alias("searches"),
            bool_and(is_midnight("search_date")).alias("untimed"),
        )
        .groupBy("force_name")
        .agg(
            map_from_entries(collect_list(struct("hour", "searches"))).alias("counts"),
            total("searches").alias("total"),
            bool_and("untimed").alias("date_only"),
        )
    )
    hour = col("hour")
    hourly_count = coalesce(col("counts")[hour], lit(0))
    hour_spine = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    return force_profiles.withColumn("hour", hour_spine).select(
        "force_name",
        (floor(hour / 24) + 1).cast("int").alias("iso_weekday"),
        (hour % 24).alias("hour_of_day"),
        hourly_count.alias("searches"),
        (hourly_count / col("total")).alias("share"),
        "date_only",
    )
