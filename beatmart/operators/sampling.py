"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    row_number,
    xxhash64,
)

from beatmart.operators.joins import broadcast_if_small, join_null_safe
from beatmart.operators.ranking import exclusive_running_sum

# Number of histogram buckets for the lowest hashes, covering twice the expected sample size.
_BUCKETS = 512


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, denominator: int, seed: int
) -> DataFrame:
    """Sample ``1 / denominator`` of each stratum without replacement, rounding the size up.

    Adds ``stratum_rows`` and ``sample_rows``. The rows with the lowest hashes of ``id_col`` are
    selected, so the sample does not depend on partitioning. No stratum is sorted or shuffled as a
    whole: a histogram of the hashes identifies the buckets that contain sampled rows, and only
    those buckets are ranked, each independently.
    """
    uniform_hash = xxhash64(lit(seed), id_col) / 2.0**64 + 0.5
    # All higher hashes share an overflow bucket, which only small strata ever need.
    bucket_id = least(
        floor(col("_ticket") * (denominator * _BUCKETS / 2)), lit(_BUCKETS)
    )
    hashed = df.withColumn("_ticket", uniform_hash).withColumn("_bucket", bucket_id)
    bucket_keys = [*strata, "_bucket"]
    stratum_window = Window.partitionBy(*strata)
    preceding_rows = exclusive_running_sum("_rows", stratum_window.orderBy("_bucket"))
    bucket_quotas = (
        hashed.groupBy(bucket_keys)
        .agg(count("*").alias("_rows"))
        .withColumn("stratum_rows", F.sum("_rows").over(stratum_window))
        .withColumn("sample_rows", ceil(col("stratum_rows") / denominator))
        .withColumn("_places", col("sample_rows") - preceding_rows)
        .where(col("_places") > 0)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(bucket_keys).orderBy("_ticket", *df.columns)
    )
    return (
        join_null_safe(hashed, broadcast_if_small(bucket_quotas), bucket_keys)
        .withColumn("_place", rank_in_bucket)
        .where(col("_place") <= col("_places"))
        .select(*df.columns, "stratum_rows", "sample_rows")
    )
