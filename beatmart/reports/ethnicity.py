"""Search rates by broad ethnic band, relative to the resident population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide, when

from beatmart.functions.rates import per_thousand, ratio, total
from beatmart.operators.columns import literal_frame, union_batches
from beatmart.operators.joins import join_null_safe
from beatmart.plans.dimensions import BANDS, broad_band
from beatmart.plans.facts import count_facts
from beatmart.plans.models import Models
from beatmart.reports.areas import filter_population_rows, lowest_deciles
from beatmart.reports.territory import with_home_force
from beatmart.storage.scratch import materialize

AGE_RANGES = ("under 10", "10-17", "18-24", "25-34", "over 34")
BAND_POPULATION_COLUMNS = [f"{band.lower()}_residents" for band in BANDS]


def banded_searches(models: Models, *group_cols: str) -> DataFrame:
    """Count fact table ``searches`` by ``lsoa_code``, ``broad_sde`` and ``group_cols``."""
    return count_facts(models.banded_facts(), "broad_sde", *group_cols)


def _banded_census(models: Models) -> DataFrame:
    census = filter_population_rows(models).withColumnRenamed("age_band", "age_range")
    bands = models.raw["census_groups"].withColumn(
        "broad_sde", broad_band("sde_number")
    )
    return census.join(bands, "ethnic_group", "left")


def banded_residents(models: Models, *group_cols: str) -> DataFrame:
    """Sum ``population`` by ``lsoa_code``, ``broad_sde`` and, optionally, ``age_range``."""
    grouped = _banded_census(models).groupBy("lsoa_code", "broad_sde", *group_cols)
    return grouped.agg(total("residents").alias("population"))


def residents_by_band(models: Models) -> DataFrame:
    """Pivot the census to one row per ``lsoa_code`` with the ``BAND_POPULATION_COLUMNS``."""
    band_aggs = (
        total(when(col("broad_sde") == band, col("residents"))).alias(name)
        for band, name in zip(BANDS, BAND_POPULATION_COLUMNS)
    )
    return _banded_census(models).groupBy("lsoa_code").agg(*band_aggs)


def _band_totals(group_cols: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum ``searches`` and ``population`` by group and non-null band."""
    combined = union_batches(*dfs).where(col("broad_sde").isNotNull())
    sums = (total(name).alias(name) for name in ("searches", "population"))
    return combined.groupBy(*group_cols, "broad_sde").agg(*sums)


def _explode_bands(df: DataFrame) -> DataFrame:
    return df.withColumn("broad_sde", explode(lit(list(BANDS))))


def ethnic_disproportionality(models: Models) -> DataFrame:
    """Compute each band's search rate by home force, and its ratio to the White rate."""
    searches = materialize(with_home_force(banded_searches(models, "force_name")))
    home_forces = searches.select("lsoa_code", "home_force").distinct()
    totals = _band_totals(
        ["home_force"],
        searches,
        banded_residents(models).join(home_forces, "lsoa_code"),
        _explode_bands(searches.select("home_force").distinct()),
    )
    force_window = Window.partitionBy("force_name")
    white_rate = F.max(when(col("broad_sde") == "White", col("rate"))).over(
        force_window
    )
    return (
        totals.withColumnRenamed("home_force", "force_name")
        .withColumn("rate", per_thousand("searches", "population"))
        .withColumn("ratio_to_white", try_divide("rate", white_rate))
    )


def deprivation_ethnicity_rates(models: Models) -> DataFrame:
    """Compare each band's observed and ``expected`` searches by deprivation decile.

    Expected counts allocate each area's searches by population share, so a ratio above 1 cannot
    be explained by the band living in more heavily searched areas.
    """
    by_area = Window.partitionBy("lsoa_code")
    residents = F.sum("population").over(by_area)
    searches = F.sum("searches").over(by_area)
    area_totals = (
        _band_totals(["lsoa_code"], banded_searches(models), banded_residents(models))
        .withColumn("expected", searches * ratio("population", residents))
        .where(col("expected").isNotNull())
        .join(models.area_codes(), "lsoa_code", "left_semi")
        .join(lowest_deciles(models.stg_imd()), "lsoa_code", "left")
    )
    keys = ["imd_decile", "broad_sde"]
    measures = ["searches", "population", "expected"]
    totals = materialize(
        area_totals.groupBy(keys).agg(*(F.sum(m).alias(m) for m in measures))
    )
    grid = _explode_bands(totals.select("imd_decile").distinct())
    return (
        join_null_safe(grid, totals, keys, "left")
        .fillna(0, measures)
        .select(
            *keys,
            "searches",
            "population",
            per_thousand("searches", "population").alias("rate"),
            "expected",
            ratio("searches", "expected").alias("ratio"),
        )
    )


def age_standardised_rates(models: Models) -> DataFrame:
    """Compute each band's crude rate and its rate age-standardised to the combined population."""
    residents = banded_residents(models, "age_range")
    residents = residents.join(models.area_codes(), "lsoa_code", "left_semi")
    ages = literal_frame(
        models.spark, [(age,) for age in AGE_RANGES], "age_range string"
    )
    strata = _band_totals(
        ["age_range"],
        banded_searches(models, "age_range"),
        residents,
        _explode_bands(ages),
    ).where(col("age_range").isin(*AGE_RANGES))

    # The unpartitioned window is safe: only 25 rows remain (five bands by five age ranges).
    age_population = F.sum("population").over(Window.partitionBy("age_range"))
    total_population = F.sum("population").over(Window.partitionBy())
    weighted_rate = per_thousand("searches", "population") * ratio(
        age_population, total_population
    )
    return (
        strata.withColumn("weighted_rate", weighted_rate)
        .groupBy("broad_sde")
        .agg(
            F.sum("searches").alias("searches"),
            F.sum("population").alias("population"),
            per_thousand(F.sum("searches"), F.sum("population")).alias("crude_rate"),
            when(F.min("population") > 0, F.sum("weighted_rate")).alias(
                "standardised_rate"
            ),
        )
    )


def ethnicity_agreement(models: Models) -> DataFrame:
    """Cross-tabulate self-defined and officer-defined ethnicity, with agreement rates by force."""
    searches = col("searches")
    agrees = col("ode") == col("broad_sde")
    force_window = Window.partitionBy("force_name")
    band_window = Window.partitionBy("force_name", "broad_sde")
    return (
        models.searches.groupBy("force_name", "sde", "ode")
        .count()
        .join(models.ethnic_bands, "sde")
        .dropna(subset=["broad_sde", "ode"])
        .repartition("force_name")
        .groupBy("force_name", "broad_sde", "ode")
        .agg(F.sum("count").alias("searches"))
        .withColumns(
            {
                "share": searches / F.sum(searches).over(band_window),
                "agrees": agrees,
                "force_agreement": F.sum(searches * agrees.cast("int")).over(
                    force_window
                )
                / F.sum(searches).over(force_window),
            }
        )
    )
