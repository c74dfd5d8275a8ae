"""Strict JSON parsing.

Spark's parser stops after the first value and ignores any trailing content. To detect trailing
content, each document is parsed as the first element of an array that ends with a sentinel.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
)

from beatmart.functions.evaluation import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the start of a number whose digits would change in a round trip through a double.
_LOSSY_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?+(?:\d{8,}+\.|0\.000|(?=[\d.]{17})\d++\.|[\d.]++[eE])"
)
# Group 2 is the next unquoted number with a fraction or exponent; group 1 is the text before it.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?+\d++(?![.eE]))*+)([-+.\deE]++)'
)
_NUMBER_MARKER = "<number 5f0c9b1e7a3d4c68>"


def _parse_with_sentinel(text: Column, sentinel: str, element_type: str) -> Column:
    wrapped = concat(lit("["), text, lit(f",{sentinel}]"))
    return from_json(wrapped, f"array<{element_type}>", STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value. Returns false for null input."""
    trailing_elements = F.slice(_parse_with_sentinel(text, '"end"', "string"), 2, 2)
    return trailing_elements.eqNullSafe(array(lit("end")))


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. Returns null for malformed JSON and non-object values."""
    return when(
        text.rlike(r"^\s*\{") & is_json(text),
        from_json(text, schema, STRICT_JSON_OPTIONS),
    )


def parse_member(text: Column, key: str, data_type: str) -> Column:
    """Parse one field of a JSON object, like ``parse_object`` but in a single pass over the text."""

    def extract_if_valid(elements: Column) -> Column:
        return when(size(elements) == 2, elements[0][key])

    return let(
        _parse_with_sentinel(text, "{}", f"struct<{key}: {data_type}>"),
        extract_if_valid,
    )


def parse_records(text: Column, record_type: str = "map<string, string>") -> Column:
    """Parse a JSON array of objects, as string maps by default. Returns null for any other input.

    Strings are unescaped, other scalars are converted to strings and nested values remain JSON.
    """

    def extract_if_valid(elements: Column) -> Column:
        records = get(elements, 0)
        is_complete = (size(elements) == 2) & (size(get(elements, 1)) == 0)
        return when(
            is_complete & forall(records, lambda record: record.isNotNull()), records
        )

    return let(
        _parse_with_sentinel(text, "[]", f"array<{record_type}>"), extract_if_valid
    )


def has_lossy_number(text: Column) -> Column:
    """Check for numbers the parser may alter, as it reads floats as doubles even for string fields."""
    return text.rlike(_LOSSY_NUMBER_PATTERN)


def escape_numbers(text: Column) -> Column:
    """Quote floats in well-formed JSON as marker-delimited strings so the parser preserves them."""
    return regexp_replace(
        text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def unescape_numbers(value: Column) -> Column:
    """Reverse ``escape_numbers`` on a scalar or nested JSON value that was parsed as a string."""
    return regexp_replace(value, f'"?{_NUMBER_MARKER}"?', "")
