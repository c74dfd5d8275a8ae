"""Completeness and validity checks for the raw searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from beatmart.functions.casts import is_not_blank
from beatmart.functions.geometry import POSITION_COLUMNS
from beatmart.functions.names import column
from beatmart.functions.rates import total
from beatmart.plans.models import Models
from beatmart.plans.placement import (
    filter_coded_areas,
    distinct_positions,
    enrich_searches,
)
from beatmart.plans.staging import search_faults
from beatmart.sources.tables import SEARCH_FIELDS, UNIT_KEY


def column_fill(df: DataFrame) -> DataFrame:
    """Count ``filled_rows`` and ``null_rows`` per column, keyed by lowercase column name."""
    column_stats = [
        struct(
            lit(name.lower()).alias("column_name"),
            count(column(name)).alias("filled_rows"),
            (count("*") - count(column(name))).alias("null_rows"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def field_completeness(raw_searches: DataFrame) -> DataFrame:
    """Count nulls and blanks per force-month and field, with monthly and force-wide fill rates."""
    row_count = count("*")
    field_stats = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("null_rows"),
            count_if(~is_not_blank(col(name))).alias("blank_rows"),
        )
        for name in SEARCH_FIELDS
    ]
    force_months = raw_searches.groupBy(UNIT_KEY).agg(
        array(*field_stats).alias("fields")
    )
    filled_count = col("row_count") - col("null_rows") - col("blank_rows")
    window = Window.partitionBy("force_name", "column_name")
    return force_months.select(*UNIT_KEY, inline("fields")).withColumns(
        {
            "filled_share": filled_count / col("row_count"),
            "force_filled_share": F.sum(filled_count).over(window)
            / F.sum("row_count").over(window),
        }
    )


def quarantine_searches(
    raw_searches: DataFrame, target: str
) -> tuple[DataFrame, DataFrame]:
    """Split the raw searches into clean rows and rows that fail strict type validation.

    Overwrites the ``state=clean`` and ``state=quarantined`` partitions of ``target`` in one pass
    and returns both. ``bad_columns`` lists the invalid columns of each quarantined row.
    """
    invalid_cols = [
        when(is_invalid, name) for name, is_invalid in sorted(search_faults().items())
    ]
    state = when(col("bad_columns") == "", "clean").otherwise("quarantined")
    validated = raw_searches.withColumn(
        "bad_columns", concat_ws(",", *invalid_cols)
    ).withColumn("state", state)
    writer = validated.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("state").parquet(target)

    stored = raw_searches.sparkSession.read.schema(validated.schema).parquet(target)
    is_clean = col("state") == "clean"
    clean = stored.where(is_clean)
    quarantined = stored.where(~is_clean)
    return clean.drop("state", "bad_columns"), quarantined.drop("state")


def fact_exclusion_funnel(models: Models) -> DataFrame:
    """Count the searches the fact table excludes (by reason), keeps and duplicates per force-month."""
    searches = models.searches
    locations, areas = models.places_and_areas(searches)
    area_matches = filter_coded_areas(areas).locate(
        distinct_positions(locations), ["copies"]
    )
    match_counts = area_matches.groupBy(POSITION_COLUMNS).agg(
        F.sum("copies").alias("matches")
    )

    status = (
        when(col("ode").isNull(), "no_ode")
        .when(~col("involved_person").eqNullSafe(True), "no_person")
        .when(col("lon").isNull() | col("lat").isNull(), "no_position")
        .when(col("matches").isNull(), "no_area")
        .otherwise("kept")
    )
    statuses = ("no_ode", "no_person", "no_position", "no_area", "kept")
    fact_rows = when(col("fate") == "kept", col("matches"))
    return (
        enrich_searches(searches, locations, match_counts)
        .withColumn("fate", status)
        .groupBy(UNIT_KEY)
        .agg(
            count("*").alias("raw_rows"),
            *(count_if(col("fate") == name).alias(name) for name in statuses),
            count_if(fact_rows > 1).alias("multiplied"),
            total(fact_rows).alias("fact_rows"),
        )
    )
