"""Entry points that run each report against a data folder."""

from pyspark.sql import DataFrame, SparkSession
from beatmart.plans.dimensions import BANDS
from beatmart.plans.models import Models
from beatmart.plans.staging import stage_imd, type_searches
from beatmart.reports import (
    areas,
    audit,
    dashboard,
    daylight,
    disclosure,
    estimates,
    ethnicity,
    outcomes,
    streets,
    territory,
    trends,
)
from beatmart.session import run_concurrently
from beatmart.sources.tables import DataFolder
from beatmart.storage.tables import overwrite_table


def _typed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_searches(DataFolder(spark, data_dir)["searches_raw"])


def area_profile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return each area's searches, population, deprivation, search rate and rank."""
    return overwrite_table(
        areas.area_profile(Models.from_folder(spark, data_dir)), target
    )


def deprivation_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search and arrest rates by deprivation decile, from most to least deprived."""
    return areas.deprivation_gradient(
        areas.area_metrics(Models.from_folder(spark, data_dir))
    )


def searches_by_old_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map search and population counts to the previous census's areas."""
    models = Models.from_folder(spark, data_dir)
    return areas.searches_by_old_area(
        areas.area_rates(models), models.raw["lsoa_lookup"]
    )


def ethnic_disproportionality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute searches per 1,000 residents by broad ethnic band in each force's territory."""
    return ethnicity.ethnic_disproportionality(Models.from_folder(spark, data_dir))


def deprivation_ethnicity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each band's searches with those expected from the local population, by decile."""
    return ethnicity.deprivation_ethnicity_rates(Models.from_folder(spark, data_dir))


def age_standardised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-standardised search rates by ethnic band."""
    return ethnicity.age_standardised_rates(Models.from_folder(spark, data_dir))


def ethnicity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate officer-defined and self-defined ethnicity by force."""
    return ethnicity.ethnicity_agreement(Models.from_folder(spark, data_dir))


def veil_of_darkness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test if an ethnicity's share of a force's searches is higher in daylight than in darkness."""
    return daylight.veil_of_darkness(_typed_searches(spark, data_dir))


def patrol_veil_of_darkness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the veil-of-darkness test on the patrol forces, which mostly work evenings."""
    return daylight.veil_of_darkness(
        type_searches(DataFolder(spark, data_dir)["patrol_searches"])
    )


def publishable_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by area and ethnic band, suppressing counts that could identify people."""
    models = Models.from_folder(spark, data_dir)
    counts = ethnicity.banded_searches(models)
    return disclosure.suppress_small_counts(counts, models.area_codes(), [*BANDS, None])


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrest and find rates, with a confidence interval for the find rate."""
    return outcomes.outcome_rates(Models.from_folder(spark, data_dir).searches)


def clothing_removal_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise searches that removed more than outer clothing, by force, age and gender."""
    return outcomes.clothing_removal_by_age(
        Models.from_folder(spark, data_dir).searches
    )


def search_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each force's searches across areas."""
    counts = territory.force_area_counts(Models.from_folder(spark, data_dir))
    return territory.search_concentration(counts)


def out_of_area_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each force searches in areas with a different home force."""
    counts = territory.force_area_counts(Models.from_folder(spark, data_dir))
    return territory.out_of_area_searches(counts)


def persistent_hot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspot areas and count the quarters in which each was among the most searched."""
    return territory.persistent_hot_areas(Models.from_folder(spark, data_dir))


def monthly_force_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each force's monthly search counts month over month and year over year."""
    return trends.monthly_force_trend(Models.from_folder(spark, data_dir).searches)


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each force's searches by weekday and hour."""
    return trends.hour_weekday_profile(Models.from_folder(spark, data_dir).searches)


def dashboard_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return a cube of totals over force, quarter, ethnicity and search object."""
    return overwrite_table(
        dashboard.dashboard_cube(Models.from_folder(spark, data_dir)), target
    )


def top_streets_per_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each force's top ten streets by search count."""
    return streets.top_streets_per_force(Models.from_folder(spark, data_dir).searches)


def operation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise named police operations into episodes and summarise their outcomes."""
    return streets.operation_episodes(Models.from_folder(spark, data_dir).searches)


def group_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters in which several people were searched together."""
    return streets.group_encounters(_typed_searches(spark, data_dir))


def approx_distinct_streets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a sketch per force and month, then use them to estimate distinct street counts."""
    sketches = estimates.street_sketches(_typed_searches(spark, data_dir))
    return estimates.estimate_distinct_streets(overwrite_table(sketches, target))


def approx_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between a search and its ingestion, by force."""
    return estimates.reporting_lag(_typed_searches(spark, data_dir))


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets with a notable share of a force's searches, with approximate counts."""
    return estimates.frequent_streets(_typed_searches(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible, weighted 1% sample of searches, stratified by force and ethnicity."""
    return audit.audit_sample(DataFolder(spark, data_dir)["searches_raw"], seed=seed)
