"""Area-level search metrics relative to population and deprivation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from beatmart.functions.rates import per_thousand, ratio, total
from beatmart.operators.joins import join_aggregates, lookup
from beatmart.operators.ranking import with_rank_counts
from beatmart.plans.models import Models
from beatmart.plans.staging import is_arrest
from beatmart.storage.scratch import materialize


def filter_population_rows(models: Models) -> DataFrame:
    """Return the census rows that count towards an area's population, keyed by ``lsoa_code``."""
    census = models.raw["census_raw"].where(col("ethnic_group").isNotNull())
    return census.withColumnRenamed("lsoa21cd", "lsoa_code")


def lowest_deciles(staged_imd: DataFrame, output_col: str = "imd_decile") -> DataFrame:
    """Return the IMD decile per ``lsoa_code``, taking the lowest (most deprived) on conflict."""
    areas = staged_imd.groupBy(col("lsoa21cd").alias("lsoa_code"))
    return areas.agg(F.min("imd_decile").alias(output_col))


def area_searches(models: Models) -> DataFrame:
    """Return every area code with its name, ``searches`` and ``arrests``, including zero counts."""
    areas = (
        models.raw["lsoa_raw"]
        .where(col("lsoa21cd").isNotNull())
        .groupBy(col("lsoa21cd").alias("lsoa_code"))
        .agg(F.min("lsoa21nm").alias("lsoa_name"))
    )
    counts = models.count_by_place(arrests=is_arrest())
    return join_aggregates("lsoa_code", areas, counts).fillna(
        0, ["searches", "arrests"]
    )


def area_rates(models: Models) -> DataFrame:
    """Return ``area_searches`` with ``population`` and the search ``rate`` per 1,000 residents."""
    census_by_area = filter_population_rows(models).groupBy("lsoa_code")
    population = census_by_area.agg(total("residents").alias("population"))
    return (
        join_aggregates("lsoa_code", area_searches(models), population)
        .fillna(0, "population")
        .withColumn("rate", per_thousand("searches", "population"))
    )


def area_metrics(models: Models) -> DataFrame:
    """Return ``area_rates`` with each area's ``imd_decile``."""
    metrics = join_aggregates(
        "lsoa_code", area_rates(models), lowest_deciles(models.stg_imd())
    )
    return metrics.select(
        "lsoa_code",
        "lsoa_name",
        "searches",
        "arrests",
        "population",
        "imd_decile",
        "rate",
    )


def area_profile(models: Models) -> DataFrame:
    """Return ``area_metrics`` with ``rate_rank``: 1 is the highest rate and ties share a rank."""
    metrics = materialize(area_metrics(models))
    rank = (col("higher") + 1).alias("rate_rank")
    return with_rank_counts(metrics, "rate").select(*metrics.columns, rank)


def deprivation_gradient(metrics: DataFrame) -> DataFrame:
    """Compute search and arrest rates per decile, and the search rate ratio to the least deprived."""
    searches, rate = col("searches"), col("rate")
    global_window = Window.partitionBy()
    least_deprived_rate = F.max(when(col("imd_decile") == 10, rate)).over(global_window)
    sum_exprs = (
        F.sum(name).alias(name) for name in ("searches", "arrests", "population")
    )
    return (
        metrics.groupBy("imd_decile")
        .agg(count("*").alias("areas"), *sum_exprs)
        .withColumn("rate", per_thousand(searches, "population"))
        .withColumns(
            {
                "arrest_share": ratio("arrests", searches),
                "search_share": ratio(searches, F.sum(searches).over(global_window)),
                "ratio_to_least_deprived": try_divide(rate, least_deprived_rate),
            }
        )
    )


def imd_release_shift(metrics: DataFrame, new_imd: DataFrame) -> DataFrame:
    """Aggregate areas, population and searches by old and new decile for a new IMD release."""
    return (
        metrics.join(lowest_deciles(new_imd, "new_decile"), "lsoa_code", "left")
        .groupBy(col("imd_decile").alias("old_decile"), "new_decile")
        .agg(
            count("*").alias("areas"),
            F.sum("population").alias("population"),
            F.sum("searches").alias("searches"),
        )
    )


def searches_by_old_area(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """Apportion each area's searches and population equally among its predecessor areas.

    Unmatched areas are grouped under a null ``old_code`` to preserve the totals.
    """
    crosswalk = (
        changes.select("old_code", col("new_code").alias("lsoa_code"))
        .dropna()
        .distinct()
    )
    match_counts = crosswalk.groupBy("lsoa_code").agg(count("*").alias("ways"))
    weighted_sums = (
        F.sum(col(name) / col("ways")).alias(name)
        for name in ("searches", "population")
    )
    areas = materialize(rates.join(match_counts, "lsoa_code", "left"))
    weighted = areas.dropna(subset="ways").withColumn("links", col("ways"))
    matched = lookup(
        crosswalk,
        weighted,
        ["lsoa_code"],
        "links",
        match_counts.toDF("lsoa_code", "links"),
    )
    unmatched = areas.where(col("ways").isNull()).fillna(1, "ways")
    return (
        matched.unionByName(unmatched, allowMissingColumns=True)
        .groupBy("old_code")
        .agg(count("*").alias("new_areas"), *weighted_sums)
        .withColumn("rate", per_thousand("searches", "population"))
    )
