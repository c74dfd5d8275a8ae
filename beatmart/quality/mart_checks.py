"""Uniqueness, not-null and referential integrity checks for the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beatmart.operators.checks import (
    build_check_report,
    not_null,
    relationship,
    unique,
    find_violations,
)
from beatmart.plans.dimensions import FACT_DIMENSIONS, LABEL_DIMENSIONS, SDE_TABLES

_PRIMARY_KEYS = (
    ("fact_imd", "lsoa21cd"),
    ("fact_lsoa", "lsoa_code"),
    *((dimension.name, dimension.label) for dimension in LABEL_DIMENSIONS),
    *((table, "sde") for table in SDE_TABLES),
)

MART_CHECKS = (
    *(
        check(model, column)
        for model, column in _PRIMARY_KEYS
        for check in (unique, not_null)
    ),
    unique("fact_demographics", "lsoa_code", "sde_id"),
    *(
        relationship("fact_stop_search", dimension.key, dimension.name)
        for dimension in FACT_DIMENSIONS
    ),
    relationship("fact_stop_search", "lsoa_code", "fact_lsoa"),
    relationship("fact_demographics", "sde_id", "sde_dim_demo"),
    relationship("fact_demographics", "lsoa_code", "fact_lsoa"),
    relationship("fact_imd", "lsoa21cd", "fact_lsoa", "lsoa_code"),
)


def check_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the pass or fail result of every mart check."""
    return build_check_report(marts, MART_CHECKS)


def mart_violations(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the values that violate a mart check."""
    return find_violations(marts, MART_CHECKS)


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in a ``check_marts`` report passed."""
    return report.where(~col("passed")).isEmpty()
