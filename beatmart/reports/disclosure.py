"""Statistical disclosure control, so published counts do not identify individuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from beatmart.functions.rates import total


def suppress_small_counts(
    counts: DataFrame, areas: DataFrame, bands: Sequence[str | None], threshold: int = 5
) -> DataFrame:
    """Return ``searches`` for every area and band, ``suppressed`` if below ``threshold``.

    Zero counts get a row and are also suppressed. An area's total is published only if it still
    allows each suppressed count to take any value from 0 to ``threshold - 1``, so even a reader
    who knows this rule cannot narrow down a suppressed count.
    """
    searches = col("searches")
    window = Window.partitionBy("lsoa_code")
    max_suppressed = threshold - 1
    all_cells = areas.select("lsoa_code", explode(lit(list(bands))).alias("broad_sde"))
    cell_counts = (
        counts.unionByName(all_cells, allowMissingColumns=True)
        .repartition("lsoa_code")
        .groupBy("lsoa_code", "broad_sde")
        .agg(total(searches).alias("searches"))
    )
    is_suppressed = searches < threshold
    num_suppressed = count_if(is_suppressed).over(window)
    suppressed_sum = F.sum(when(is_suppressed, searches)).over(window)
    can_publish_total = (num_suppressed == 0) | suppressed_sum.between(
        max_suppressed, max_suppressed * (num_suppressed - 1)
    )
    return cell_counts.select(
        "lsoa_code",
        "broad_sde",
        when(~is_suppressed, searches).alias("searches"),
        is_suppressed.alias("suppressed"),
        when(can_publish_total, F.sum(searches).over(window)).alias("area_searches"),
    )
