"""Parsing and validation of the location and outcome JSON fields in raw search records.

Creating a JSON parser per row would dominate the cost of many jobs. Nearly all values follow a
standard layout with no escapes, so a regex fast path validates them and extracts their fields
directly. All other values fall back to the JSON parser. Both paths produce the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from beatmart.functions.casts import to_real, to_whole
from beatmart.functions.evaluation import let
from beatmart.functions.json_text import is_json, parse_object

# Java's regex engine matches an enumerated character class much faster than one with a range.
_CONTROL_CHARACTERS = "".join(rf"\x{code:02x}" for code in range(32))
_STRING_PATTERN = rf'"[^"\\{_CONTROL_CHARACTERS}]*+"'
_DEGREES_PATTERN = r"-?+(?!0\d)\d{1,3}+\.\d++"
_COORDINATE_PATTERN = rf'(?:"{_DEGREES_PATTERN}"|{_DEGREES_PATTERN})'
_STANDARD_LOCATION_PATTERN = (
    rf'^\{{"latitude": ?+{_COORDINATE_PATTERN}, ?+'
    rf'"street": ?+\{{"id": ?+(?!0)\d{{1,18}}+, ?+"name": ?+{_STRING_PATTERN}\}}, ?+'
    rf'"longitude": ?+{_COORDINATE_PATTERN}\}}\z'
)
_STANDARD_OUTCOME_PATTERN = (
    rf'^\{{"id": ?+{_STRING_PATTERN}, ?+"name": ?+{_STRING_PATTERN}\}}\z'
)
LOCATION_SCHEMA = (
    "latitude string, longitude string, street struct<id: string, name: string>"
)


def _extract_number_field(standard_json: Column, key: str) -> Column:
    return regexp_extract(standard_json, rf'"{key}": ?+"?+([^",}}]++)', 1)


def _extract_string_field(standard_json: Column, key: str) -> Column:
    return regexp_extract(standard_json, rf'"{key}": ?+"([^"]*+)', 1)


def parse_location_fields(location: Column) -> dict[str, Column]:
    """Extract ``lat``, ``lon``, ``street_id`` and ``street_name``, each null if missing or invalid."""
    is_standard = location.rlike(_STANDARD_LOCATION_PATTERN)
    parsed = parse_object(location, LOCATION_SCHEMA)

    def extract_field(
        fast_path: Column, fallback: Callable[[Column], Column]
    ) -> Column:
        return when(is_standard, fast_path).otherwise(let(parsed, fallback))

    def extract_coordinate(key: str) -> Column:
        return extract_field(
            _extract_number_field(location, key).cast("double"),
            lambda loc: to_real(loc[key]),
        )

    street_id = _extract_number_field(location, "id")
    street_name = _extract_string_field(location, "name")
    return {
        "lat": extract_coordinate("latitude"),
        "lon": extract_coordinate("longitude"),
        "street_id": extract_field(
            street_id.cast("long"), lambda loc: to_whole(loc["street"]["id"])
        ),
        "street_name": extract_field(street_name, lambda loc: loc["street"]["name"]),
    }


def is_malformed_location(location: Column) -> Column:
    """Check whether a location is malformed JSON or has an unparseable coordinate or street ID."""

    def has_invalid_field(loc: Column) -> Column:
        lat = loc["latitude"]
        lon = loc["longitude"]
        street_id = loc["street"]["id"]
        return (
            (lat.isNotNull() & to_real(lat).isNull())
            | (lon.isNotNull() & to_real(lon).isNull())
            | (street_id.isNotNull() & to_whole(street_id).isNull())
        )

    parsed = parse_object(location, LOCATION_SCHEMA)
    is_malformed = ~is_json(location) | let(parsed, has_invalid_field)
    return when(~location.rlike(_STANDARD_LOCATION_PATTERN), is_malformed).otherwise(
        False
    )


def outcome_name(outcome_object: Column) -> Column:
    """Extract the ``name`` field from an outcome object."""
    fast_path = when(
        outcome_object.rlike(_STANDARD_OUTCOME_PATTERN),
        _extract_string_field(outcome_object, "name"),
    )
    return fast_path.otherwise(parse_object(outcome_object, "name string")["name"])


def is_malformed_outcome(outcome_object: Column) -> Column:
    """Check whether an outcome object is malformed JSON. Returns false for null input."""
    return when(
        ~outcome_object.rlike(_STANDARD_OUTCOME_PATTERN), ~is_json(outcome_object)
    ).otherwise(False)
