"""Query entry points for running data quality checks and audits on a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from beatmart.plans.models import Models
from beatmart.plans.warehouse import Warehouse
from beatmart.quality import areas, completeness, labels, loading, mart_checks
from beatmart.sources.tables import RECORDED_ON, DataFolder
from beatmart.storage.scratch import scratch_folder


def check_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run all 29 uniqueness, not-null and relationship checks, building the marts if missing."""
    warehouse = Warehouse(spark, target or scratch_folder(spark, "marts"))
    if not warehouse.exists():
        warehouse.promote(warehouse.stage(Models.from_folder(spark, data_dir)))
    return mart_checks.check_marts(warehouse.tables())


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that would fail a mart check, without writing the marts."""
    models = Models.from_folder(spark, data_dir)
    return mart_checks.mart_violations(models.search_marts() | models.area_marts())


def quarantine_searches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine raw searches with unparseable values and list their invalid columns."""
    raw_searches = DataFolder(spark, data_dir)["searches_raw"]
    _, quarantined = completeness.quarantine_searches(
        raw_searches, target or scratch_folder(spark, "quarantine")
    )
    return quarantined.select(
        "force_name", "batch_month", "loaded_at", "datetime", "location", "bad_columns"
    )


def fact_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each force-month's searches are excluded from or duplicated in the fact table."""
    return completeness.fact_exclusion_funnel(Models.from_folder(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's fill rate by force and month."""
    return completeness.field_completeness(DataFolder(spark, data_dir)["searches_raw"])


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ from a more frequent one only in case or whitespace."""
    return labels.label_variants(Models.from_folder(spark, data_dir).searches)


def reconcile_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log with the raw table for each force-month."""
    folder = DataFolder(spark, data_dir)
    return loading.reconcile_load_log(folder["searches_raw"], folder["load_log"])


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score monthly batches against their force's median row count."""
    return loading.batch_volume_anomalies(DataFolder(spark, data_dir)["searches_raw"])


def area_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area code's coverage in the boundary, census, IMD and lookup tables."""
    folder = DataFolder(spark, data_dir)
    return areas.area_source_coverage(
        folder["lsoa_raw"],
        folder["census_raw"],
        folder["imd_raw"],
        folder["lsoa_lookup"],
    )


def boundary_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boundary features that would drop, misassign or duplicate searches."""
    return areas.boundary_defects(DataFolder(spark, data_dir)["lsoa_raw"])
