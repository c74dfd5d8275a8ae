"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    date_format,
    expr,
    floor,
    lit,
    lpad,
    quarter,
    sequence,
    transform,
    trunc,
    when,
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret it in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(calendar_date(timestamp_col), "month")


def month_label(timestamp_col: str) -> Column:
    """Format a timestamp as a month label, e.g. ``2024-07``."""
    return date_format(calendar_date(timestamp_col), "yyyy-MM")


def quarter_number(timestamp_col: str) -> Column:
    """Return a sequential quarter index that is continuous across years."""
    return F.year(timestamp_col) * 4 + quarter(timestamp_col) - 1


def quarter_label(quarter_index: Column) -> Column:
    """Format a ``quarter_number`` index as a label, e.g. ``2024-Q3``."""
    year = lpad(floor(quarter_index / 4).cast("string"), 4, "0")
    return concat(year, lit("-Q"), (quarter_index % 4 + 1).cast("string"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)")


def period_number(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    epoch_seconds = seconds_between(
        expr("TIMESTAMP_NTZ '1970-01-01'"), col(timestamp_col)
    )
    return floor(floor(epoch_seconds).cast("long") / duration.total_seconds())


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def is_midnight(timestamp_col: str) -> Column:
    """Check whether the time is exactly 00:00:00, a common placeholder for an unknown time."""
    return col(timestamp_col) == calendar_date(timestamp_col).cast("timestamp_ntz")


def complete_months(start_month: str, run_date: date) -> Column:
    """Return ``yyyy-MM`` labels from ``start_month`` to the last full month before ``run_date``."""
    first_month = lit(date.fromisoformat(f"{start_month}-01"))
    last_month = add_months(lit(run_date.replace(day=1)), -1)
    months = when(
        first_month <= last_month,
        sequence(first_month, last_month, expr("INTERVAL 1 MONTH")),
    )
    return transform(
        coalesce(months, array()), lambda month: date_format(month, "yyyy-MM")
    )
