"""Safe casts for raw strings. Invalid values become null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    replace,
    trim,
    when,
)

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_TIME_PATTERN = r"[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?"
_TIMEZONE_PATTERN = r" ?(?:Z|[+-]\d\d(?::?\d\d)?)"
# ISO 8601 date with optional time and time zone. Group 1 captures the local date and time.
ISO_TIMESTAMP_PATTERN = (
    rf"^\s*(\d{{4}}-\d\d-\d\d(?:{_TIME_PATTERN})?)(?:{_TIMEZONE_PATTERN})?\s*$"
)


def to_flag(value: Column) -> Column:
    """Cast true/t/yes/y/1 and false/f/no/n/0 to boolean, ignoring case and surrounding whitespace."""
    return value.try_cast("boolean")


def to_real(value: Column) -> Column:
    """Cast a finite decimal to double. A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``."""
    is_decimal = value.cast("string").rlike(rf"^\s*+{DECIMAL_PATTERN}\s*+$")
    number = value.try_cast("double")
    return when(is_decimal & (F.abs(number) < float("inf")), number)


def to_whole(value: Column) -> Column:
    """Cast to a 64-bit integer, rounding half away from zero."""
    text = value.cast("string")
    return coalesce(
        text.try_cast("long"), text.try_cast("decimal(38,0)").try_cast("long")
    )


def to_wall_clock(value: Column) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``. Any offset or ``Z`` is dropped, not applied."""
    local_time = replace(
        regexp_extract(value, ISO_TIMESTAMP_PATTERN, 1), lit(","), lit(".")
    )
    return local_time.try_cast("timestamp_ntz")


def is_not_blank(value: Column) -> Column:
    """Check whether a string contains a non-space character. Returns null for null input."""
    return trim(value) != ""


def raise_if_invalid(
    parsed: Column, is_invalid: Column, raw: Column, name: str
) -> Column:
    """Return ``parsed``, or fail the job and report the raw value if ``is_invalid`` is true."""
    message = concat(lit(f"Unreadable {name}: "), raw)
    return when(is_invalid, raise_error(message)).otherwise(parsed)
