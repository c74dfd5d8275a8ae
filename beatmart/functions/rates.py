"""Proportions, rates and confidence intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, sqrt, when


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(_column(denominator) > 0, _column(numerator) / _column(denominator))


def per_thousand(events: Column | str, population: Column | str) -> Column:
    """Return events per 1,000 residents, or null if the population is not positive."""
    return ratio(1000.0 * _column(events), population)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for a proportion, or nulls if there are no trials."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes * ratio(trials - successes, trials) + z * z / 4)
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    upper = when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return when(trials > 0, lower), when(trials > 0, upper)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))
