"""Builders for the fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode, when

from beatmart.functions.geometry import make_point
from beatmart.functions.rates import total
from beatmart.operators.columns import pack_small_columns
from beatmart.operators.dimensions import with_dimension_ids
from beatmart.operators.joins import MaterializedFrame
from beatmart.operators.spatial_join import ShapeIndex
from beatmart.plans.dimensions import FACT_DIMENSIONS
from beatmart.plans.placement import (
    distinct_places,
    join_to_areas,
    explode_boundary_copies,
)

SEARCH_FACT_COLUMNS = (
    "age_range",
    "outcome_id",
    "sde_id",
    "ode_id",
    "gender",
    "leg_id",
    "outcome_linked_to_object",
    "removal_clothing",
    "search_date",
    "location_point",
    "street_id",
    "street_name",
    "vehicle_in_search",
    "obj_id",
    "force_id",
    "lsoa_code",
)
_FLAGS = ("outcome_linked_to_object", "removal_clothing", "vehicle_in_search")
_LABEL_ROW = ("force_name", "number", "label")


def _is_person_search() -> Column:
    return col("ode").isNotNull() & col("involved_person")


def person_searches(searches: DataFrame) -> DataFrame:
    """Filter to the fact table's scope: person searches with an officer-defined ethnicity."""
    return searches.where(_is_person_search())


def _unpivot_locations_and_labels(
    searches: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Unpivot each search into a location row (``number`` 0) and label rows (1 onwards).

    The location is populated only for person searches. Columns that do not apply to a row hold
    empty strings, because Spark uses a slower aggregation path for null grouping keys.
    """
    values = array(when(_is_person_search(), col("location")), *labels)
    is_location = col("number") == 0
    value = col("value")
    return searches.select(
        "force_name", posexplode(values).alias("number", "value")
    ).select(
        when(is_location, value).otherwise("").alias("location"),
        when(is_location, "").otherwise(col("force_name")).alias("force_name"),
        "number",
        when(is_location, "").otherwise(value).alias("label"),
    )


def fact_places(searches: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Return the distinct locations of person searches, with the fields the fact table needs.

    If ``labels`` is given, extra rows list the distinct values of those columns per force.
    """
    fields = ["street_id", "street_name"]
    if labels:
        return distinct_places(
            _unpivot_locations_and_labels(searches, labels), *_LABEL_ROW, fields=fields
        )
    return distinct_places(person_searches(searches), fields=fields)


def extract_places_and_labels(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extract ``fact_places`` and the dimension labels of all searches in a single scan.

    Each label row populates one label column and leaves the others null. It also retains
    ``force_name``, the only dimension in which a null would count as a member.
    """
    labels = [dim.label for dim in FACT_DIMENSIONS if dim.label != "force_name"]
    unpivoted = fact_places(searches, labels)
    index = col("number")
    label_cols = (
        when(index == i, col("label")).alias(name) for i, name in enumerate(labels, 1)
    )
    locations = unpivoted.where(index == 0).drop(*_LABEL_ROW)
    return locations, unpivoted.where(index > 0).select("force_name", *label_cols)


def vehicle_flag(search_type: Column) -> Column:
    """Return whether a person search included a vehicle, or null for other search types."""
    return when(search_type == "Person search", False).when(
        search_type == "Person and Vehicle search", True
    )


def search_fact(
    searches: DataFrame,
    locations: DataFrame,
    areas: ShapeIndex,
    members: MaterializedFrame,
    *extra_cols: str
) -> DataFrame:
    """Build ``fact_stop_search``, with one row per person search and containing area.

    Labels are replaced with dimension IDs. Searches outside every area are dropped, and overlapping
    boundaries produce multiple rows. Rows are never deduplicated: searches have no primary key, and
    people searched together may match in every column. ``extra_cols`` are passed through from
    ``searches`` after the fact columns.
    """
    with_ids = with_dimension_ids(
        person_searches(searches), members, FACT_DIMENSIONS
    ).withColumn("vehicle_in_search", vehicle_flag(col("search_type")))
    # IDs are sequential within each dimension, so the total member count is an upper bound.
    max_values = {dim.key: members.rows for dim in FACT_DIMENSIONS} | dict.fromkeys(
        _FLAGS, 1
    )
    packed, unpack_exprs = pack_small_columns(with_ids, max_values)
    located = explode_boundary_copies(
        join_to_areas(packed, locations, areas)
    ).withColumns(unpack_exprs)
    point = make_point(col("lon"), col("lat"))
    return located.withColumn("location_point", point).select(
        *SEARCH_FACT_COLUMNS, *extra_cols
    )


def count_facts(
    located: DataFrame, *group_cols: Column | str, **conditions: Column
) -> DataFrame:
    """Count ``fact_stop_search`` rows by ``lsoa_code`` and ``group_cols`` without building it.

    ``located`` is the output of ``Models.place``. The result has the total count, ``searches``,
    and a count of the rows matching each condition.
    """
    copies = col("copies")
    count_exprs = (
        total(when(condition, copies)).alias(name)
        for name, condition in conditions.items()
    )
    return located.groupBy("lsoa_code", *group_cols).agg(
        total(copies).alias("searches"), *count_exprs
    )


def area_fact(staged_boundaries: DataFrame) -> DataFrame:
    """Build ``fact_lsoa``: the code, name and geometry of every boundary row."""
    return staged_boundaries.select("lsoa_code", "lsoa_name", "lsoa_polygon")


def demographics_fact(
    staged_demographics: DataFrame, census_groups: DataFrame
) -> DataFrame:
    """Build ``fact_demographics``: population by area and ``sde_id`` (null if unmatched)."""
    sde_lookup = census_groups.select(
        col("ethnic_group").alias("eg"), col("sde_number").alias("sde_id")
    )
    return staged_demographics.join(sde_lookup, "eg", "left").select(
        "lsoa_code", "sde_id", "pop_count"
    )
