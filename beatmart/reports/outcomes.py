"""Outcome reports for searches of people."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from beatmart.functions.rates import ratio, wilson_interval
from beatmart.plans.staging import is_arrest


def outcome_rates(searches: DataFrame) -> DataFrame:
    """Compute arrest rate and find rate (with 95% Wilson CI) by force, object and ethnicity."""
    search_count = count("*")
    arrests = count_if(is_arrest())
    known = count("outcome_linked_to_object")
    finds = count_if("outcome_linked_to_object")
    ci_lower, ci_upper = wilson_interval(finds, known)
    return (
        searches.where("involved_person")
        .groupBy("force_name", "search_object", "ode")
        .agg(
            search_count.alias("searches"),
            arrests.alias("arrests"),
            (arrests / search_count).alias("arrest_rate"),
            known.alias("known"),
            finds.alias("finds"),
            ratio(finds, known).alias("find_rate"),
            ci_lower.alias("find_low"),
            ci_upper.alias("find_high"),
        )
    )


def clothing_removal_by_age(searches: DataFrame) -> DataFrame:
    """Compare each force's rate of removing more than outer clothing with all others combined."""
    removed = col("removal_clothing")
    cohort_window = Window.partitionBy("age_range", "gender")
    others = (
        F.sum(name).over(cohort_window) - col(name) for name in ("removals", "known")
    )
    return (
        searches.where(col("involved_person") & col("force_name").isNotNull())
        .groupBy("force_name", "age_range", "gender")
        .agg(
            count("*").alias("searches"),
            count(removed).alias("known"),
            count_if(removed).alias("removals"),
            count_if(removed & ~col("outcome_linked_to_object")).alias("fruitless"),
        )
        .withColumns(
            {"removal_rate": ratio("removals", "known"), "others_rate": ratio(*others)}
        )
    )
