"""Distribution of each force's searches across areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, first

from beatmart.functions.periods import quarter_label, quarter_number
from beatmart.functions.rates import clamp
from beatmart.operators.ranking import (
    consecutive_run_id,
    exclusive_running_sum,
    top_fraction,
)
from beatmart.plans.facts import count_facts
from beatmart.plans.models import Models
from beatmart.storage.scratch import materialize


def force_area_counts(models: Models) -> DataFrame:
    """Count fact table ``searches`` by ``lsoa_code`` and non-null ``force_name``."""
    return models.count_by_place("force_name").where(col("force_name").isNotNull())


def with_home_force(counts: DataFrame) -> DataFrame:
    """Add ``home_force``, the force with the most searches in the area, to area-force counts.

    Ties are broken alphabetically. Areas with no searches by a known force are dropped.
    """
    force = col("force_name")
    volume = F.sum("searches").over(Window.partitionBy("lsoa_code", force))
    rank_window = Window.partitionBy("lsoa_code").orderBy(
        force.isNull(), desc("_volume"), force
    )
    return (
        counts.repartition("lsoa_code")
        .withColumn("_volume", volume)
        .withColumn("home_force", first(force).over(rank_window))
        .where(col("home_force").isNotNull())
        .drop("_volume")
    )


def out_of_area_searches(counts: DataFrame) -> DataFrame:
    """Aggregate each force's searches by the home force of the area where they occurred."""
    searches = col("searches")
    return (
        with_home_force(counts)
        .groupBy("force_name", "home_force")
        .agg(F.sum(searches).alias("searches"), count("*").alias("areas"))
        .withColumns(
            {
                "share": searches
                / F.sum(searches).over(Window.partitionBy("force_name")),
                "away": col("force_name") != col("home_force"),
            }
        )
    )


def search_concentration(counts: DataFrame) -> DataFrame:
    """Compute each force's top-decile share, areas covering half its searches, and Gini index.

    Areas with equal counts share a histogram bin. A force with T searches has fewer than sqrt(2T)
    bins, so sorting them is cheap regardless of the number of areas.
    """
    bin_value = col("size")
    frequency = col("tied")
    areas_above = col("busier_areas")
    areas = col("areas")
    searches = col("searches")
    searches_above = col("busier_searches")
    window = Window.partitionBy("force_name")
    histogram = (
        counts.groupBy("force_name", searches.alias("size"))
        .agg(count("*").alias("tied"), F.sum(searches).alias("held"))
        .withColumns(
            {
                "areas": F.sum(frequency).over(window),
                "searches": F.sum("held").over(window),
                "busier_areas": exclusive_running_sum(
                    "tied", window.orderBy(bin_value.desc())
                ),
                "busier_searches": exclusive_running_sum(
                    "held", window.orderBy(bin_value.desc())
                ),
            }
        )
    )
    top_decile_areas = clamp(ceil(areas / 10) - areas_above, 0, frequency)
    areas_for_half = clamp(
        ceil((searches / 2 - searches_above) / bin_value), 0, frequency
    )
    # Gini numerator: each count is added per lower-count area and subtracted per higher-count area.
    pairwise_diffs = col("held").cast("double") * (areas - frequency - 2 * areas_above)
    return histogram.groupBy("force_name", "areas", "searches").agg(
        (F.sum(top_decile_areas * bin_value) / searches).alias("top_tenth_share"),
        F.sum(areas_for_half).alias("areas_for_half"),
        (F.sum(pairwise_diffs) / areas / searches).alias("gini"),
    )


def persistent_hot_areas(models: Models) -> DataFrame:
    """Count each area's quarters in the top decile by searches, and its longest consecutive run."""
    quarter = col("quarter")
    area_searches = models.place(models.searches)
    counts = count_facts(area_searches, quarter_number("search_date").alias("quarter"))
    hotspots = top_fraction(
        materialize(counts.where(quarter.isNotNull())), "searches", 10, ["quarter"]
    )
    runs = (
        hotspots.withColumn("run", consecutive_run_id(quarter, ["lsoa_code"]))
        .groupBy("lsoa_code", "run")
        .agg(
            count("*").alias("length"),
            F.sum("searches").alias("searches"),
            F.min(quarter).alias("first"),
            F.max(quarter).alias("last"),
        )
    )
    return runs.groupBy("lsoa_code").agg(
        F.sum("length").alias("hot_quarters"),
        F.sum("searches").alias("hot_searches"),
        quarter_label(F.min("first")).alias("first_quarter"),
        quarter_label(F.max("last")).alias("last_quarter"),
        F.max("length").alias("longest_run"),
    )
