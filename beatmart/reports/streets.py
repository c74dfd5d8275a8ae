"""Street-level reports: top streets, group searches and named operations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    row_number,
    when,
)

from beatmart.functions.casts import is_not_blank
from beatmart.functions.periods import calendar_date, is_midnight
from beatmart.operators.columns import select_non_null
from beatmart.operators.joins import broadcast_if_small, lookup
from beatmart.plans.staging import is_arrest, unpack_location
from beatmart.storage.scratch import materialize

CHILD_AGES = ("under 10", "10-17")


def top_streets_per_force(searches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each force's most searched streets, keyed by id because names are not unique.

    Streets are ranked from counts pre-aggregated by location. Only the top streets' searches are
    read again, to count active days.
    """
    street_key = ["force_name", "street_id"]
    loc_key = ["force_name", "location"]
    counts = searches.groupBy(loc_key).agg(count("*").alias("searches"))
    locations = materialize(
        select_non_null(
            unpack_location(counts), street_key, "location", "street_name", "searches"
        )
    )
    rank_window = Window.partitionBy("force_name").orderBy(
        desc("searches"), "street_id"
    )
    top_streets = broadcast_if_small(
        locations.groupBy(street_key)
        .agg(F.sum("searches").alias("searches"))
        .withColumn("street_rank", row_number().over(rank_window))
        .where(col("street_rank") <= top_n)
    )
    top_locations = locations.join(top_streets, street_key, "left_semi")
    names = top_locations.groupBy(street_key).agg(
        F.min("street_name").alias("street_name")
    )
    days = (
        lookup(
            searches,
            top_locations.drop("street_name"),
            loc_key,
            "searches",
            all_keys=locations,
        )
        .groupBy(street_key)
        .agg(count_distinct(calendar_date("search_date")).alias("active_days"))
    )
    totals = locations.groupBy("force_name").agg(
        F.sum("searches").alias("force_searches")
    )
    share = (col("searches") / col("force_searches")).alias("share")
    enriched = (
        days.join(names, street_key)
        .join(top_streets, street_key)
        .join(totals, "force_name")
    )
    return enriched.select(
        "force_name",
        "street_rank",
        "street_id",
        "street_name",
        "searches",
        "active_days",
        share,
    )


def group_encounters(searches: DataFrame) -> DataFrame:
    """Find encounters where a force searched several people at the same time and street.

    Midnight timestamps are excluded because they often mean the time is unknown. ``loaded_at`` is
    part of the grouping key so that duplicate loads of a unit do not create false groups.
    """
    encounter_key = ["force_name", "street_id", "search_date", "loaded_at"]
    person_searches = unpack_location(searches.where("involved_person"))
    aggregations = {
        "people": count("*"),
        "children": count_if(col("age_range").isin(*CHILD_AGES)),
        "arrests": count_if(is_arrest()),
    }
    return (
        select_non_null(person_searches, encounter_key, "age_range", "outcome", "ode")
        .where(~is_midnight("search_date"))
        .groupBy(encounter_key)
        .agg(
            *(expr.alias(name) for name, expr in aggregations.items()),
            count_distinct("ode").alias("ethnicities"),
        )
        .where(col("people") > 1)
    )


def operation_episodes(searches: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionise each named operation into episodes, splitting at gaps over ``max_gap_days``."""
    operation_key = ["force_name", "operation_name"]
    day = col("day")
    operation_searches = unpack_location(
        searches.where(is_not_blank(col("operation_name")))
    )
    daily_counts = materialize(
        select_non_null(
            operation_searches, [*operation_key, "search_date"], "street_id", "outcome"
        )
        .groupBy(*operation_key, calendar_date("search_date").alias("day"), "street_id")
        .agg(count("*").alias("searches"), count_if(is_arrest()).alias("arrests"))
    )
    day_window = Window.partitionBy(operation_key).orderBy(day)
    is_same_episode = datediff(day, lag(day).over(day_window)) <= max_gap_days
    episodes = (
        daily_counts.select(*operation_key, day)
        .distinct()
        .withColumn("start", when(is_same_episode, None).otherwise(day))
        .select(*operation_key, day, F.max("start").over(day_window).alias("first_day"))
    )
    return (
        daily_counts.join(episodes, [*operation_key, "day"])
        .groupBy(*operation_key, "first_day")
        .agg(
            F.max(day).alias("last_day"),
            count_distinct(day).alias("active_days"),
            F.sum("searches").alias("searches"),
            F.sum("arrests").alias("arrests"),
            count_distinct("street_id").alias("streets"),
        )
    )
