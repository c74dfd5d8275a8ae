"""Helpers to avoid evaluating expensive expressions, such as parsers, more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def evaluate_once(*columns: Column | str) -> Column:
    """Project columns through a generator so downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a plain projection by inlining the projected expression into
    the predicate. Generator output blocks this predicate pushdown.
    """
    return inline(array(struct(*columns)))
