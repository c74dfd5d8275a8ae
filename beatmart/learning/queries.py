"""Query entry points that run the statistical models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatmart.learning import areas, forecast, outcomes
from beatmart.plans.models import Models
from beatmart.sources.tables import DataFolder


def find_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that later searches find their object, training on earlier ones."""
    return outcomes.find_rate_model(Models.from_folder(spark, data_dir).searches)


def adjusted_arrest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrest odds ratios by ethnicity, controlling for force, search object and age."""
    return outcomes.adjusted_arrest_odds(Models.from_folder(spark, data_dir).searches)


def area_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected searches per area, given population, deprivation and age."""
    return areas.area_volume_model(Models.from_folder(spark, data_dir))


def area_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into six clusters for like-for-like comparison."""
    return areas.area_typology(Models.from_folder(spark, data_dir))


def force_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of searches per force, alongside the actual volumes."""
    return forecast.force_volume_forecast(DataFolder(spark, data_dir)["searches_raw"])
