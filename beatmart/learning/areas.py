"""Regression and clustering models that compare each area with similar areas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p, try_divide, when

from beatmart.functions.rates import total
from beatmart.operators.joins import join_aggregates
from beatmart.operators.kmeans import with_clusters
from beatmart.operators.regression import poisson_expectation
from beatmart.plans.models import Models
from beatmart.reports.areas import area_metrics, filter_population_rows
from beatmart.reports.ethnicity import BAND_POPULATION_COLUMNS, residents_by_band
from beatmart.storage.scratch import materialize


def _select_eligible_areas(models: Models, features: DataFrame) -> DataFrame:
    """Join ``features`` to the metrics of areas with a non-null search rate and IMD decile."""
    areas = area_metrics(models).dropna(subset=["rate", "imd_decile"])
    return join_aggregates("lsoa_code", areas, features)


def area_volume_model(models: Models) -> DataFrame:
    """Compare actual and ``expected`` searches per area, given deprivation and young adult share.

    Fits a Poisson regression with population as the exposure. If no maximum likelihood estimate
    exists, such as when there are no searches, ``expected`` and ``ratio`` are null.
    """
    young_count = total(when(col("age_band") == "18-24", col("residents"))).alias(
        "young"
    )
    young_adults = filter_population_rows(models).groupBy("lsoa_code").agg(young_count)
    areas = materialize(
        _select_eligible_areas(models, young_adults).select(
            "lsoa_code",
            col("searches").alias("events"),
            col("population").alias("size"),
            "imd_decile",
            (col("young") / col("population")).alias("young_share"),
        )
    )
    expected = poisson_expectation(areas, ["imd_decile", "young_share"])
    return areas.select(
        "lsoa_code",
        col("events").alias("searches"),
        "young_share",
        expected.alias("expected"),
        try_divide("events", expected).alias("ratio"),
    )


def area_typology(models: Models, num_clusters: int = 6) -> DataFrame:
    """Cluster areas by ethnic mix, deprivation and search rate using k-means."""
    features = {
        "deprivation": col("imd_decile").cast("double"),
        "log_rate": log1p("rate"),
        **{name: col(name) / col("population") for name in BAND_POPULATION_COLUMNS},
    }
    areas = materialize(
        _select_eligible_areas(models, residents_by_band(models)).withColumns(features)
    )
    return with_clusters(areas, list(features), num_clusters).select(
        "lsoa_code",
        "rate",
        "imd_decile",
        col("cluster").alias("area_kind"),
        col("cluster_size").alias("kind_areas"),
    )
