"""The star schema models, exposed as queries over a data folder.

Queries for materialized models write to ``target`` (a scratch folder by default) and return the
rows read back from storage.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from beatmart.functions.geometry import vertex_count
from beatmart.functions.periods import timestamp_ntz_literal
from beatmart.functions.wkt import to_wkt
from beatmart.operators.columns import union_batches
from beatmart.operators.dimensions import build_members
from beatmart.plans import incremental, placement, stable_ids
from beatmart.plans.dictionary import data_dictionary
from beatmart.plans.dimensions import (
    LABEL_DIMENSIONS,
    SDE_DIMENSION,
    SDE_TABLES,
    dimension_tables,
)
from beatmart.plans.models import Models
from beatmart.plans.staging import describe_boundaries
from beatmart.plans.warehouse import STAGING_VIEWS, Warehouse, row_counts, write_tables
from beatmart.session import run_concurrently
from beatmart.sources.search_answers import ParsedResponses
from beatmart.sources.search_service import SearchResponses
from beatmart.sources.tables import DataFolder
from beatmart.storage.scratch import scratch_folder
from beatmart.storage.tables import BlueGreenTable, publish_view, overwrite_table


def stg_stop_search(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage raw searches: cast and rename columns, and parse the location and outcome JSON."""
    staged = Models.from_folder(spark, data_dir).stg_stop_search(strict)
    return publish_view(staged, "stg_stop_search")


def stg_lsoa(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage raw boundaries and summarize each geometry's type, size and bounding box."""
    staged = publish_view(
        Models.from_folder(spark, data_dir).stg_lsoa(strict), "stg_lsoa"
    )
    return describe_boundaries(staged)


def stg_imd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw deprivation ranks using the marts' column names."""
    return publish_view(Models.from_folder(spark, data_dir).stg_imd(), "stg_imd")


def stg_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the population by area and census ethnic group, summed over ages."""
    return publish_view(
        Models.from_folder(spark, data_dir).stg_demographics(), "stg_demographics"
    )


def label_dims(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build force, officer-defined ethnicity, legislation, outcome and search object dimensions."""
    members = build_members(
        Models.from_folder(spark, data_dir).searches, LABEL_DIMENSIONS
    )
    tables = dimension_tables(members)
    selected = {
        dimension.name: tables[dimension.name] for dimension in LABEL_DIMENSIONS
    }
    stored = write_tables(
        spark, selected, target or scratch_folder(spark, "dimensions")
    )
    return union_batches(*(dim.members(stored[dim.name]) for dim in LABEL_DIMENSIONS))


def sde_dims(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build both self-defined ethnicity dimensions, with their IDs and broad ethnic groups."""
    members = build_members(
        Models.from_folder(spark, data_dir).searches, [SDE_DIMENSION]
    )
    tables = dimension_tables(members)
    selected = {name: tables[name] for name in SDE_TABLES}
    stored = write_tables(
        spark, selected, target or scratch_folder(spark, "dimensions")
    )
    return union_batches(
        *(
            table.select(lit(name).alias("dimension"), "*")
            for name, table in stored.items()
        )
    )


def fact_stop_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the fact table of person searches, with their census areas and dimension IDs."""
    fact = overwrite_table(
        Models.from_folder(spark, data_dir).fact_stop_search(), target
    )
    return fact.select([f"{c}.*" if c == "location_point" else c for c in fact.columns])


def fact_lsoa(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the fact table of boundary codes, names and geometries, returning geometries as WKT."""
    fact = overwrite_table(Models.from_folder(spark, data_dir).fact_lsoa(), target)
    polygon = col("lsoa_polygon")
    return fact.withColumns(
        {"lsoa_polygon": to_wkt(polygon), "vertex_count": vertex_count(polygon)}
    )


def fact_imd(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the fact table of deprivation rank and decile by area."""
    return overwrite_table(stg_imd(spark, data_dir), target)


def fact_demographics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the fact table of population by area, using the same ethnicity IDs as the searches."""
    models = Models.from_folder(spark, data_dir)
    publish_view(models.stg_demographics(), "stg_demographics")
    return overwrite_table(models.fact_demographics(), target)


def build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build all fifteen models and return each one's materialization type and row count."""
    warehouse = Warehouse(spark, target or scratch_folder(spark, "marts"))
    marts = warehouse.build(Models.from_folder(spark, data_dir))
    counts = row_counts({name: spark.table(name) for name in (*STAGING_VIEWS, *marts)})
    materialized = when(col("model").isin(*STAGING_VIEWS), "view").otherwise("table")
    return counts.select("model", materialized.alias("materialized"), "row_count")


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str = "beatmart",
) -> DataFrame:
    """Register all fifteen models in the catalog and write their data dictionary."""
    folder = DataFolder(spark, data_dir)
    if target is None:
        # Use a unique database so a scratch run cannot replace persistent marts in the catalog.
        target, database = (
            scratch_folder(spark, "marts"),
            f"{database}_{uuid.uuid4().hex}",
        )
    warehouse = Warehouse(spark, target)
    warehouse.build(Models(spark, folder))
    names = warehouse.register(database, folder.in_sql())
    entries = data_dictionary(
        {name: spark.table(f"{database}.{name}") for name in names}
    )
    return BlueGreenTable(spark, f"{target}/dictionary").replace(entries)


def locate_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search to every boundary row containing it, keeping unmatched searches."""
    models = Models.from_folder(spark, data_dir)
    return placement.locate_searches(
        models.searches, *models.places_and_areas(models.searches)
    )


def locate_searches_with_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per search with its containing area, respecting polygon holes."""
    models = Models.from_folder(spark, data_dir)
    return placement.assign_single_area(
        models.searches, *models.places_and_areas(models.searches)
    )


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    initial_load_cutoff: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Build the fact table from loads before the cutoff, refresh it, and return summary counts."""
    models = Models.from_folder(spark, data_dir)
    raw = models.raw["searches_raw"]
    fact_table = incremental.IncrementalFact(
        spark, target or scratch_folder(spark, "fact")
    )
    if not fact_table.exists():
        fact_table.refresh(
            raw.where(col("loaded_at") < timestamp_ntz_literal(initial_load_cutoff)),
            models.areas,
        )
    fact_table.refresh(raw, models.areas)
    return (
        fact_table.fact()
        .groupBy("lsoa_code", "force_id", "sde_id", "outcome_id")
        .agg(
            count("*").alias("searches"),
            count_if(col("step") > incremental.FIRST_STEP).alias("added"),
            F.max("search_date").alias("last_search"),
        )
    )


def merge_dimension_labels(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add new labels from API responses to the dimensions; report IDs a rebuild would change."""
    folder, target = DataFolder(spark, data_dir), target or scratch_folder(
        spark, "dimensions"
    )
    _, responses = run_concurrently(
        spark,
        lambda: stable_ids.build_if_absent(target, Models(spark, folder)),
        lambda: ParsedResponses(SearchResponses.recorded_in(folder)),
    )
    return stable_ids.merge_dimension_labels(target, responses.standard_rows())
