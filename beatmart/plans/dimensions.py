"""The seven dimension tables and the broad ethnic groups that link searches to the census."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from beatmart.operators.columns import literal_frame, union_batches
from beatmart.operators.dimensions import MEMBER_KEY, Dimension, assign_label_ids
from beatmart.operators.joins import MaterializedFrame
from beatmart.sources.tables import SCHEMAS

LABEL_DIMENSIONS = (
    Dimension("forces_dim", "force_name", "force_id", keeps="all"),
    Dimension("ode_dim", "ode", "ode_id"),
    Dimension("legislation_dim", "legislation", "leg_id"),
    Dimension("outcome_dim", "outcome", "outcome_id", keeps="not_blank"),
    Dimension("search_object_dim", "search_object", "obj_id"),
)
SDE_DIMENSION = Dimension("sde_dim_ss", "sde", "sde_id", descending=True)
FACT_DIMENSIONS = (*LABEL_DIMENSIONS, SDE_DIMENSION)
# The search fact and the census fact each have their own copy of the ethnicity dimension.
SDE_TABLES = ("sde_dim_ss", "sde_dim_demo")

# Inclusive sde_id range of each broad ethnic group. IDs are assigned in sort order, so these
# ranges assume the standard 19 self-defined ethnicity labels.
BANDS = {
    "White": (1, 4),
    "Other": (5, 7),
    "Mixed": (8, 11),
    "Black": (12, 14),
    "Asian": (15, 19),
}

# Maps each census ethnic group to its sde_id.
CENSUS_GROUPS = {
    "White: Irish": 1,
    "White: Gypsy or Irish Traveller, Roma or Other White": 2,
    "White: English, Welsh, Scottish, Northern Irish or British": 3,
    "Other ethnic groups: Arab, Other Asian, Other Black or any other ethnic group": 7,
    "Mixed or Multiple ethnic groups: White and Asian, White and Black African, White and Black Caribbean or Other Mixed": 11,
    "Black, Black British, Black Welsh, Caribbean or African: Caribbean": 12,
    "Black, Black British, Black Welsh, Caribbean or African: African": 14,
    "Asian, Asian British or Asian Welsh: Pakistani": 15,
    "Asian, Asian British or Asian Welsh: Indian": 16,
    "Asian, Asian British or Asian Welsh: Chinese": 17,
    "Asian, Asian British or Asian Welsh: Bangladeshi": 19,
}


def default_census_groups(spark: SparkSession) -> DataFrame:
    """Build ``census_groups`` from ``CENSUS_GROUPS``, for deployments without their own table."""
    return literal_frame(spark, list(CENSUS_GROUPS.items()), SCHEMAS["census_groups"])


def broad_band(
    sde_id_col: str, id_ranges: Mapping[str, tuple[int, int]] = BANDS
) -> Column:
    """Map an ethnicity ID to its broad ethnic group, or null if it is outside every range."""
    sde_id = col(sde_id_col)
    return coalesce(
        *(when(sde_id.between(*bounds), group) for group, bounds in id_ranges.items())
    )


def dimension_tables(members: MaterializedFrame) -> dict[str, DataFrame]:
    """Return all seven dimension tables keyed by name, each sorted by ID."""
    tables = {
        dimension.name: members.in_order(dimension.table(members.frame), dimension.key)
        for dimension in LABEL_DIMENSIONS
    }
    ethnicities = members.in_order(banded_ethnicities(members), "sde_id")
    return tables | dict.fromkeys(SDE_TABLES, ethnicities)


def banded_ethnicities(members: MaterializedFrame) -> DataFrame:
    """Return the self-defined ethnicities with ``sde_id`` and ``broad_sde``."""
    return SDE_DIMENSION.table(members.frame).withColumn(
        "broad_sde", broad_band("sde_id")
    )


def read_members(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the members of the search fact's dimension tables under ``folder``."""

    def read_dimension(dimension: Dimension) -> DataFrame:
        reader = spark.read.schema(f"{dimension.label} string, {dimension.key} long")
        return dimension.members(reader.parquet(f"{folder}/{dimension.name}"))

    return union_batches(*map(read_dimension, FACT_DIMENSIONS))


def rebuilt_members(labels: DataFrame) -> MaterializedFrame:
    """Assign the given dimension labels the IDs they would get in a full rebuild."""
    return assign_label_ids(
        labels.select(MEMBER_KEY).distinct(), descending=[SDE_DIMENSION.name]
    )
