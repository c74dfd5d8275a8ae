"""The "veil of darkness" test of Grogger and Ridgeway (2006).

Per-resident rates do not reflect the street population. This test needs no population benchmark:
the same time of day is light in summer and dark in winter, and ethnicity is harder to see in the
dark. A group with a higher share of searches in daylight may be subject to visual profiling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count_if,
    exp,
    floor,
    hour,
    lit,
    minute,
    sqrt,
    when,
    zeroifnull,
)

from beatmart.functions.geometry import POSITION_COLUMNS, point_from_columns
from beatmart.functions.periods import is_midnight
from beatmart.functions.rates import ratio
from beatmart.functions.sun import (
    DUSK_ELEVATION_DEG,
    SUNSET_ELEVATION_DEG,
    sun_elevation,
)
from beatmart.operators.columns import select_non_null
from beatmart.operators.proximity import is_valid_position
from beatmart.plans.facts import person_searches
from beatmart.plans.staging import unpack_location

_Z_95 = 1.96


def _light_and_dark_counts(searches: DataFrame, timezone: str) -> DataFrame:
    """Count ``light`` and ``dark`` searches per force, ethnicity and half hour of the day."""
    located = unpack_location(person_searches(searches))
    utc_timestamp = convert_timezone(lit(timezone), lit("UTC"), "search_date")
    half_hour = hour("search_date") * 2 + floor(minute("search_date") / 30)
    elevation = col("sun")
    return (
        select_non_null(
            located, ["force_name", "search_date", *POSITION_COLUMNS], "ode"
        )
        .where(is_valid_position() & ~is_midnight("search_date"))
        .withColumn("utc", utc_timestamp)
        .withColumn("sun", sun_elevation(col("utc"), point_from_columns()))
        .groupBy("force_name", "ode", half_hour.alias("half_hour"))
        .agg(
            count_if(elevation > SUNSET_ELEVATION_DEG).alias("light"),
            count_if(elevation < DUSK_ELEVATION_DEG).alias("dark"),
        )
    )


def _log_variance() -> Column:
    """Return the variance of the log odds ratio, aggregated over a group's strata."""
    light = col("for_light")
    dark = col("for_dark")
    concordant = col("concordant")
    light_sum, dark_sum = F.sum(light), F.sum(dark)
    return (
        ratio(F.sum(concordant * light), light_sum * light_sum)
        + ratio(
            F.sum(concordant * dark + (1 - concordant) * light), light_sum * dark_sum
        )
        + ratio(F.sum((1 - concordant) * dark), dark_sum * dark_sum)
    ) / 2


def veil_of_darkness(
    searches: DataFrame, baseline: str = "White", timezone: str = "Europe/London"
) -> DataFrame:
    """Estimate each force's daylight-to-darkness odds ratio for each ethnicity versus the baseline.

    The Mantel-Haenszel estimate is stratified by half hour, using only those in which the force has
    both daylight and darkness searches. ``low`` and ``high`` bound the 95% confidence interval,
    using the variance of Robins, Breslow and Greenland (1986). ``verdict`` is ``more by daylight``
    or ``more in the dark`` if the interval excludes 1, otherwise ``no evidence``; it is not
    corrected for multiple comparisons. ``timezone`` is the time zone of the search timestamps.
    """
    light = col("light")
    dark = col("dark")
    is_baseline = col("ode") == baseline
    stratum = Window.partitionBy("force_name", "half_hour")
    baseline_light = zeroifnull(F.max(when(is_baseline, light)).over(stratum))
    baseline_dark = zeroifnull(F.max(when(is_baseline, dark)).over(stratum))
    sample_size = light + dark + baseline_light + baseline_dark
    strata = _light_and_dark_counts(searches, timezone).withColumns(
        {
            "is_comparable": (F.sum(light).over(stratum) > 0)
            & (F.sum(dark).over(stratum) > 0),
            "for_light": light * ratio(baseline_dark, sample_size),
            "for_dark": dark * ratio(baseline_light, sample_size),
            "concordant": ratio(light + baseline_dark, sample_size),
        }
    )
    odds_ratio = ratio(F.sum("for_light"), F.sum("for_dark"))
    error_factor = exp(_Z_95 * sqrt(_log_variance()))
    verdict = when(col("low") > 1, "more by daylight")
    verdict = verdict.when(col("high") < 1, "more in the dark")
    return (
        strata.where(col("is_comparable") & ~is_baseline & (light + dark > 0))
        .groupBy("force_name", "ode")
        .agg(
            F.sum(light).alias("light_searches"),
            F.sum(dark).alias("dark_searches"),
            odds_ratio.alias("odds_ratio"),
            (odds_ratio / error_factor).alias("low"),
            (odds_ratio * error_factor).alias("high"),
        )
        .withColumn("verdict", verdict.otherwise("no evidence"))
    )
