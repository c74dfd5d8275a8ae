"""Area groups that are comparable between the previous and current census."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    instr,
    lit,
    substr,
    substring_index,
)

from beatmart.operators.components import with_component
from beatmart.operators.joins import with_group_totals
from beatmart.storage.scratch import materialize


def lookup_change_groups(lookup: DataFrame) -> DataFrame:
    """Group old and new areas into the smallest zones that are comparable across both censuses.

    Each group is a connected component of areas linked by splits, merges and boundary changes.
    Node IDs are ``old:CODE`` or ``new:CODE`` because the same code may appear in both editions.
    """
    old_node = concat(lit("old:"), "old_code")
    new_node = concat(lit("new:"), "new_code")
    areas = (
        lookup.select(explode(array(old_node, new_node)).alias("area"))
        .dropna()
        .distinct()
    )
    members = materialize(
        with_component(areas, "area", lookup.select(old_node, new_node))
    )
    area = col("area")
    members_with_totals = with_group_totals(
        members,
        ["component"],
        F.min(area).alias("group_key"),
        count_if(area.startswith("old")).alias("old_areas"),
        count_if(area.startswith("new")).alias("new_areas"),
    )
    return members_with_totals.select(
        substring_index(area, ":", 1).alias("edition"),
        substr(area, instr(area, ":") + 1).alias("area_code"),
        "group_key",
        "old_areas",
        "new_areas",
    )
