"""Sample searches for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from beatmart.operators.sampling import stratified_sample
from beatmart.plans.staging import type_searches

_STRATA = ("force_name", "ode")
_OUTPUT_COLUMNS = ("batch_month", "datetime", "location", "object_of_search", "outcome")


def audit_sample(
    raw_searches: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample covering every force and ethnicity; weights sum to the row count.

    Searches have no primary key and duplicates are sampled separately, so each is identified by
    its file and row index. ``raw_searches`` must therefore be read directly from Parquet.
    """
    row_id = struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    searches = type_searches(raw_searches.withColumn("place", row_id))
    sample = stratified_sample(
        searches.select(*_STRATA, *_OUTPUT_COLUMNS, "place"),
        _STRATA,
        "place",
        one_in,
        seed,
    )
    weight = (col("stratum_rows") / col("sample_rows")).alias("weight")
    return sample.select(
        *_STRATA, "stratum_rows", "sample_rows", weight, *_OUTPUT_COLUMNS
    )
