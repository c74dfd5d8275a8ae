"""Logistic regression models of search outcomes.

All predictors are categorical, so searches are first counted per *cell* (a combination of factor
levels) and the models are fitted to those counts.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    hour,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from beatmart.functions.casts import is_not_blank
from beatmart.functions.periods import timestamp_ntz_literal
from beatmart.functions.rates import clamp, total
from beatmart.operators.columns import select_non_null
from beatmart.operators.regression import LogisticModel, fit_logistic
from beatmart.plans.facts import person_searches
from beatmart.plans.staging import is_arrest
from beatmart.storage.scratch import materialize_with_aggregates

ARREST_FACTORS = ("ode", "force_name", "search_object", "age_range")
ARREST_BASELINES = MappingProxyType({"ode": "White"})
FIND_FACTORS = (
    "force_name",
    "search_object",
    "legislation",
    "search_type",
    "hour_of_day",
)
# A prior that each level changes the odds of a find by about a third; regularizes rare levels.
_FIND_RIDGE_PENALTY = 10.0
_MIN_PROBABILITY = 1e-9


def _term_name(factor: str, level: Column) -> Column:
    """Return the coefficient name ``factor=level``, or just the factor name for a null level."""
    return concat_ws("=", lit(factor), level)


def _term_names(factors: Sequence[str]) -> Column:
    return array(*(_term_name(factor, col(factor)) for factor in factors))


def _aggregate_factor_levels(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Sum ``size`` and ``events`` by ``factor``, ``level`` and ``term``."""
    level_structs = (
        struct(lit(name), col(name), _term_name(name, col(name))).cast(
            "struct<factor: string, level: string, term: string>"
        )
        for name in factors
    )
    return (
        cells.select(inline(array(*level_structs)), "size", "events")
        .groupBy("factor", "level", "term")
        .agg(F.sum("size").alias("size"), F.sum("events").alias("events"))
    )


def _baseline_terms(levels: DataFrame, overrides: Mapping[str, str]) -> Column:
    """Return each factor's baseline term, using its most frequent level unless overridden."""
    sort_key = struct(-col("size"), isnull("level"), "level")
    most_frequent = levels.groupBy("factor").agg(min_by("level", sort_key)).collect()
    baselines = {factor: level for factor, level in most_frequent} | overrides
    return array(
        *(_term_name(factor, lit(level)) for factor, level in baselines.items())
    )


def adjusted_arrest_odds(
    searches: DataFrame, baselines: Mapping[str, str] = ARREST_BASELINES
) -> DataFrame:
    """Estimate each level's arrest odds ratio against its baseline, adjusted for the other factors.

    Factors missing from ``baselines`` use their most frequent level. A unit ridge penalty keeps
    estimates finite for rare levels. Odds ratios are null if all searches or none end in arrest.
    """
    cells, totals = materialize_with_aggregates(
        person_searches(searches)
        .where(is_not_blank(col("outcome")))
        .groupBy(*ARREST_FACTORS)
        .agg(count("*").alias("size"), count_if(is_arrest()).alias("events")),
        trials=total("size"),
        arrests=total("events"),
    )
    levels = _aggregate_factor_levels(cells, ARREST_FACTORS)
    odds_ratio = lit(None).cast("double")
    if 0 < totals["arrests"] < totals["trials"]:
        terms = array_except(
            _term_names(ARREST_FACTORS), _baseline_terms(levels, baselines)
        )
        model = fit_logistic(cells.withColumn("terms", terms))
        levels = levels.join(model.effect_table(searches.sparkSession), "term", "left")
        odds_ratio = coalesce(exp("effect"), lit(1.0))
    return levels.select(
        "factor",
        col("level").alias("factor_level"),
        col("size").alias("searches"),
        col("events").alias("arrests"),
        odds_ratio.alias("odds_ratio"),
    )


def find_rate_model(
    searches: DataFrame, train_until: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Train on searches before ``train_until`` and predict the find probability for the rest."""
    label_col = "outcome_linked_to_object"
    is_training = col("is_training")
    cells, training_totals = materialize_with_aggregates(
        select_non_null(searches, ["search_date", label_col], *FIND_FACTORS[:-1])
        .withColumn("hour_of_day", hour("search_date"))
        .withColumn(
            "is_training", col("search_date") < timestamp_ntz_literal(train_until)
        )
        .groupBy(is_training, *FIND_FACTORS)
        .agg(count("*").alias("size"), count_if(label_col).alias("events")),
        trials=total(when(is_training, col("size"))),
        finds=total(when(is_training, col("events"))),
    )
    cells = cells.withColumn("terms", _term_names(FIND_FACTORS))
    finds = training_totals["finds"]
    trials = training_totals["trials"]
    if 0 < finds < trials:
        model = fit_logistic(cells.where(is_training), _FIND_RIDGE_PENALTY)
    else:
        model = LogisticModel(math.log((finds + 1) / (trials - finds + 1)), effects={})
    return model.with_probability(cells.where(~is_training)).select(
        *FIND_FACTORS,
        col("size").alias("searches"),
        col("events").alias("finds"),
        clamp(col("probability"), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY).alias(
            "probability"
        ),
    )
