"""Detect near-duplicate dimension labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, min_by, regexp_replace, struct, trim

from beatmart.operators.dimensions import label_counts
from beatmart.operators.joins import with_group_totals
from beatmart.plans.dimensions import FACT_DIMENSIONS
from beatmart.storage.scratch import materialize


def label_variants(searches: DataFrame) -> DataFrame:
    """Find dimension members that differ from a more frequent one only in case or whitespace.

    Each variant gets its own surrogate key, shifts subsequent keys, and is missed by reports that
    filter on the ``usual_label``.
    """
    label = col("label")
    normalized = lower(trim(regexp_replace(label, r"\s+", " ")))
    counts = materialize(
        label_counts(searches, FACT_DIMENSIONS).withColumn("plain", normalized)
    )
    canonical_label = min_by(label, struct(-col("count"), label)).alias("usual_label")
    return (
        with_group_totals(counts, ["dimension", "plain"], canonical_label)
        .where(label != col("usual_label"))
        .select("dimension", label, col("count").alias("searches"), "usual_label")
    )
