"""Near-repeat analysis: searches that occur shortly after another search nearby.

A self-join would be quadratic at high-volume locations, so time is bucketed into periods as long as
the lookback window. Within a period, every search after the first at a location is a repeat by
definition, and only a location's first and last searches are needed as candidate predecessors.
Only the few searches with no same-location predecessor need a proximity join, which stops at the
first match. Repeat counts are totals minus non-repeats, which avoids joining back to the searches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lag,
    sequence,
    struct,
    when,
)

from beatmart.functions.geometry import POSITION_COLUMNS
from beatmart.functions.periods import interval, month_label, month_start, period_number
from beatmart.functions.rates import total
from beatmart.operators.columns import union_batches, select_non_null
from beatmart.operators.proximity import (
    AXES,
    ProximityPredicate,
    with_cartesian_coords,
    is_valid_position,
)
from beatmart.plans.staging import unpack_location
from beatmart.storage.scratch import materialize

_EVENT_KEY = [*POSITION_COLUMNS, "search_date"]
# To limit skew, split each location into spans of this many periods, plus a copy of the prior period.
_PERIODS_PER_SPAN = 4


def _first_events_per_location_period(
    events: DataFrame, proximity: ProximityPredicate, lookback: timedelta
) -> DataFrame:
    """Return the first events per location and period, with that group's latest timestamp as ``last``.

    ``opens`` flags events that are not same-location repeats, and ``leads`` flags the earliest of
    those per grid cell and period. All window functions share a single shuffle.
    """
    period = col("period")
    event_time = col("search_date")
    current_span, next_span = (
        floor((period + offset) / _PERIODS_PER_SPAN) for offset in (0, 1)
    )
    partition_cols = ["cell", "span"]
    location_window = Window.partitionBy(*partition_cols, *POSITION_COLUMNS).orderBy(
        period, event_time
    )
    period_window = Window.partitionBy(*partition_cols, *POSITION_COLUMNS, period)
    previous_time = when(
        lag(period).over(location_window) < period,
        lag(event_time).over(location_window),
    )
    is_repeat = col("last_before") >= event_time - interval(lookback)
    earliest_time = F.min(when(col("opens"), event_time)).over(
        Window.partitionBy(*partition_cols, period)
    )
    return (
        with_cartesian_coords(events)
        .withColumns(
            {"cell": proximity.cell(), "period": period_number("search_date", lookback)}
        )
        .withColumn("span", explode(sequence(current_span, next_span)))
        .repartition(*partition_cols)
        .withColumn("last_before", previous_time)
        .withColumns(
            {
                "first": F.min(event_time).over(period_window),
                "last": F.max(event_time).over(period_window),
                "last_before": F.max("last_before").over(period_window),
            }
        )
        .where((event_time == col("first")) & (col("span") == current_span))
        .withColumn("opens", ~is_repeat.eqNullSafe(True))
        .withColumn("leads", col("opens") & (event_time == earliest_time))
        .select(*events.columns, "period", "last", "opens", "leads")
    )


def _find_initiating_searches(
    first_events: DataFrame, proximity: ProximityPredicate, lookback: timedelta
) -> DataFrame:
    """Return searches with no earlier search nearby within the lookback window."""
    period = col("period")
    event_time = col("search_date")
    # All locations in a cell are within the radius of each other, so only ``leads`` rows can qualify.
    candidates = first_events.where("leads")
    predecessor_entries = array(
        struct(period, event_time),
        struct((period + 1).alias("period"), col("last").alias("search_date")),
    )
    predecessor_time = col("other_search_date")
    is_in_lookback = (predecessor_time < event_time) & (
        predecessor_time >= event_time - interval(lookback)
    )
    predecessors = first_events.select(
        *POSITION_COLUMNS, *AXES, inline(predecessor_entries)
    )
    return proximity.join(
        candidates, predecessors, "left_anti", ["period"], is_in_lookback, sparse=True
    )


def near_repeat_searches(
    searches: DataFrame,
    radius_m: float = 200,
    lookback: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Count near and same-location repeats per force and month. Predecessors may be from any force."""
    located_searches = select_non_null(
        unpack_location(searches), _EVENT_KEY, "force_name"
    )
    events = materialize(
        located_searches.where(is_valid_position())
        .groupBy(located_searches.columns)
        .count()
    )
    proximity = ProximityPredicate(radius_m)
    search_count = col("count")
    first_events = with_cartesian_coords(
        materialize(_first_events_per_location_period(events, proximity, lookback))
    )
    keys = ["force_name", month_start("search_date").alias("search_month")]
    return (
        union_batches(
            events.select(*keys, search_count),
            first_events.where("opens").select(*keys, search_count.alias("openings")),
            # Materialize so the join tasks, which sort both sides, need no extra memory to aggregate.
            materialize(
                _find_initiating_searches(first_events, proximity, lookback).select(
                    *keys, search_count.alias("unprompted")
                )
            ),
        )
        .groupBy("force_name", "search_month")
        .agg(
            total(search_count).alias("searches"),
            (total(search_count) - total("unprompted")).alias("near_repeats"),
            (total(search_count) - total("openings")).alias("same_spot_repeats"),
        )
        .withColumns(
            {
                "search_month": month_label("search_month"),
                "repeat_share": col("near_repeats") / col("searches"),
            }
        )
    )
