"""Staging views that cast and rename raw columns without adding or dropping rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col

from beatmart.functions import search_fields
from beatmart.functions.casts import raise_if_invalid, to_flag, to_wall_clock
from beatmart.functions.geometry import (
    bounding_box,
    rings_of,
    vertex_count,
    get_vertices,
)
from beatmart.functions.rates import total
from beatmart.functions.wkt import from_wkt

STAGED_SEARCH_COLUMNS = (
    "age_range",
    "outcome",
    "involved_person",
    "sde",
    "ode",
    "gender",
    "legislation",
    "outcome_linked_to_object",
    "removal_clothing",
    "search_date",
    "lat",
    "lon",
    "street_id",
    "street_name",
    "search_outcome",
    "operation",
    "search_type",
    "operation_name",
    "search_object",
    "force_name",
)
# Maps staged column names to raw column names.
COLUMN_RENAMES = {
    "sde": "self_defined_ethnicity",
    "ode": "officer_defined_ethnicity",
    "search_type": "type",
    "search_object": "object_of_search",
}
FLAGS = {
    "involved_person": "involved_person",
    "outcome_linked_to_object": "outcome_linked_to_object_of_search",
    "removal_clothing": "removal_of_more_than_outer_clothing",
}


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        **{name: col(raw_name) for name, raw_name in COLUMN_RENAMES.items()},
        **{name: to_flag(col(raw_name)) for name, raw_name in FLAGS.items()},
        "search_date": to_wall_clock(col("datetime")),
        "search_outcome": search_fields.outcome_name(col("outcome_object")),
    }


@cache
def _location_columns() -> dict[str, Column]:
    return search_fields.parse_location_fields(col("location"))


def unpack_location(df: DataFrame) -> DataFrame:
    """Add ``lat``, ``lon``, ``street_id`` and ``street_name`` from the JSON in ``location``.

    Many searches share a location, so aggregation jobs group by the raw string before parsing it.
    """
    return df.withColumns(_location_columns())


def type_searches(raw: DataFrame) -> DataFrame:
    """Add the staged columns to raw searches, leaving ``location`` as unparsed JSON."""
    return raw.withColumns(_typed_columns())


def search_faults() -> dict[str, Column]:
    """Map each parsed raw column to a predicate that is true for malformed values."""
    parsers = {"datetime": to_wall_clock, **dict.fromkeys(FLAGS.values(), to_flag)}
    return {
        **{
            name: col(name).isNotNull() & parse(col(name)).isNull()
            for name, parse in parsers.items()
        },
        "location": search_fields.is_malformed_location(col("location")),
        "outcome_object": search_fields.is_malformed_outcome(col("outcome_object")),
    }


def stage_searches(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Build ``stg_stop_search``. Malformed values become null, or raise an error if ``strict``."""
    if strict:
        raw = raw.withColumns(
            {
                name: raise_if_invalid(col(name), is_malformed, col(name), name)
                for name, is_malformed in search_faults().items()
            }
        )
    return unpack_location(type_searches(raw)).select(*STAGED_SEARCH_COLUMNS)


def is_arrest() -> Column:
    """Return whether a search ended in an arrest."""
    return col("outcome") == "Arrest"


@cache
def _boundary_geometry() -> Column:
    return from_wkt(col("geometry_wkt"))


def type_boundaries(raw: DataFrame) -> DataFrame:
    """Rename the code and name columns to match the marts, and parse WKT into ``lsoa_polygon``."""
    renamed = raw.withColumnsRenamed({"lsoa21cd": "lsoa_code", "lsoa21nm": "lsoa_name"})
    return renamed.withColumn("lsoa_polygon", _boundary_geometry())


def stage_boundaries(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Build ``stg_lsoa``. Malformed WKT gives a null geometry, or raises an error if ``strict``."""
    polygon = col("lsoa_polygon")
    wkt = col("geometry_wkt")
    if strict:
        polygon = raise_if_invalid(
            polygon, wkt.isNotNull() & polygon.isNull(), wkt, "geometry_wkt"
        )
    return type_boundaries(raw).select(
        "fid", "lsoa_code", "lsoa_name", "lat", "lon", polygon.alias("lsoa_polygon")
    )


def describe_boundaries(staged: DataFrame) -> DataFrame:
    """Replace each geometry with its type, ring count, vertex count and bounding box."""
    polygon = col("lsoa_polygon")
    return staged.withColumns(
        {
            "geometry_kind": polygon["kind"],
            "ring_count": array_size(rings_of(polygon)).cast("long"),
            "vertex_count": vertex_count(polygon),
            **bounding_box(get_vertices(polygon)),
        }
    ).drop("lsoa_polygon")


def stage_imd(raw: DataFrame) -> DataFrame:
    """Build ``stg_imd``: each area's deprivation rank and decile, where 1 is most deprived."""
    return raw.select(
        col("lsoa_code_2021").alias("lsoa21cd"),
        col("lsoa_name_2021").alias("lsoa21nm"),
        "imd_rank",
        "imd_decile",
    )


def sum_population(census: DataFrame) -> DataFrame:
    """Sum ``residents`` over ages. Rows without an area or an ethnic group are dropped."""
    keys = ["lsoa21cd", "ethnic_group"]
    return (
        census.dropna(subset=keys)
        .groupBy(keys)
        .agg(total("residents").alias("residents"))
    )


def stage_demographics(census: DataFrame) -> DataFrame:
    """Build ``stg_demographics``: population by area and census ethnic group (``eg``)."""
    return sum_population(census).toDF("lsoa_code", "eg", "pop_count")
