import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array_size, col, lit, size, struct

from beatmart.functions import casts, json_text, names, periods, search_fields, sun, wkt
from beatmart.operators.columns import literal_frame
from tests.builders import location


def evaluate(spark, function, texts):
    df = literal_frame(spark, [(text,) for text in texts], "text string")
    return df.select(function(col("text"))).toArrow().column(0).to_pylist()


def assert_maps(spark, function, cases: dict):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def generate_corrupted_texts(text: str, count: int) -> list[str]:
    """Generate synthetic corruptions of a string: truncations, suffixes and one-character edits."""
    rng = random.Random(text)
    results = [text[:end] for end in range(len(text) + 1)]
    results += [text + suffix for suffix in (" ", "x", "]", "}", ",1", text)]
    for pos in rng.choices(range(len(text)), k=count):
        char = rng.choice(
            ['"', "'", "\\", ",", ":", "{", "}", "[", "]", "0", " ", "\n", "x", ""]
        )
        results.append(text[:pos] + char + text[pos + rng.randrange(2) :])
    return results


def parse_json_or_default(default, text: str):
    try:
        return json.loads(text)
    except ValueError:
        return default


def test_boolean_casts(spark):
    truthy = ("true", " T ", "Yes", "y", "1")
    falsy = ("FALSE", "f", "no ", "N", "0")
    invalid = dict.fromkeys(["", "on", "2", "unknown", None])
    assert_maps(
        spark,
        casts.to_flag,
        dict.fromkeys(truthy, True) | dict.fromkeys(falsy, False) | invalid,
    )


def test_numeric_casts(spark):
    invalid = dict.fromkeys(
        ["", "NaN", "Infinity", "1d", "0x1p3", "n/a", "1e999", None]
    )
    assert_maps(
        spark, casts.to_real, {"51.512345": 51.512345, " -5e-05": -0.00005} | invalid
    )
    integers = {
        "12.5": 13,
        "-12.5": -13,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert_maps(spark, casts.to_whole, integers | invalid)


def test_timestamp_cast_ignores_utc_offsets(spark):
    offsets = ("+01:00", "Z", "", "-08:00", "+0530")
    cases = {
        f"2025-03-30T01:30:00{offset}": datetime(2025, 3, 30, 1, 30)
        for offset in offsets
    }
    cases["2025-06-01 00:30:00.25+01:00"] = datetime(2025, 6, 1, 0, 30, 0, 250_000)
    invalid = ["2025-02-30T00:00:00Z", "31/13/2024T00:14:00Z"]
    invalid += ["2025", "2025-06-01T00:30:00Zx", ""]
    assert_maps(spark, casts.to_wall_clock, cases | dict.fromkeys(invalid))


def test_timestamp_cast_allows_missing_seconds_but_rejects_truncated_fields(spark):
    valid = [
        "2025-06-01T12:30" + suffix
        for suffix in ("", "Z", "+01:00", "-0500", ":00,0+01")
    ]
    truncated = [
        "2025-06-1",
        "2025-06-01T",
        "2025-06-01T12:3",
        "2025-06-01T12:30:00+01:0",
    ]
    cases = dict.fromkeys(valid, datetime(2025, 6, 1, 12, 30)) | dict.fromkeys(
        truncated
    )
    assert_maps(spark, casts.to_wall_clock, cases)


@pytest.mark.parametrize(
    ("start", "expected"),
    [("2024-11", ["2024-11", "2024-12", "2025-01"]), ("2025-02", [])],
)
def test_complete_months(spark, start, expected):
    months = periods.complete_months(start, date(2025, 2, 15))
    assert spark.range(1).select(months).first()[0] == expected


def test_sun_elevation_matches_london_almanac(spark):
    london = {"lon": lit(-0.13), "lat": lit(51.51)}
    almanac = {
        "2024-06-21T12:02:00": 61.9,
        "2024-12-21T11:59:00": 15.1,
        "2024-06-21T20:22:00": sun.SUNSET_ELEVATION_DEG,
        "2024-11-03T16:30:00": sun.SUNSET_ELEVATION_DEG,
    }

    def compute_elevation(text):
        return sun.sun_elevation(casts.to_wall_clock(text), london)

    assert evaluate(spark, compute_elevation, almanac) == pytest.approx(
        list(almanac.values()), abs=1
    )


def test_column_names_are_normalised_and_deduplicated(spark):
    assert_maps(
        spark,
        names.attribute_column_name,
        {"Edit___Count": "EDIT__COUNT", "a  b": "A__B"},
    )
    assert_maps(
        spark, names.header_column_name, {"\t Income, low (%)\n": "INCOME_LOW_PCT"}
    )
    assert names.deduplicate_column_names(["a", "A", "a", "b"], taken=["B"]) == [
        "a",
        "A_2",
        "a_3",
        "b_2",
    ]


def test_is_json_matches_strict_parser(spark):
    texts = [
        *generate_corrupted_texts(location(-0.5, 51.25), 1500),
        "null",
        "5",
        '"text"',
        "[]",
    ]
    assert_maps(
        spark,
        json_text.is_json,
        {text: parse_json_or_default(..., text) is not ... for text in texts},
    )


def test_parse_records_accepts_only_arrays_of_objects(spark):
    body = '[{"a": "x", "b": {"c": [1, null]}}, {}, {"d": true, "e": null}]'
    texts = [
        *generate_corrupted_texts(body, 2500),
        "[]",
        "{}",
        "[null]",
        "[[]]",
        '[{}, "{}"]',
        "null",
    ]

    def count_records(records):
        is_valid = isinstance(records, list) and all(
            isinstance(r, dict) for r in records
        )
        return len(records) if is_valid else None

    cases = {text: count_records(parse_json_or_default(None, text)) for text in texts}
    assert_maps(spark, lambda text: array_size(json_text.parse_records(text)), cases)


def test_location_fast_path_matches_full_parser(spark):
    edge_cases = ["a, b: {c}", "name", "longitude", '"name":', "Tŷ", "", "back\\slash"]
    locations = [location(1.5, 2.5, 3, name) for name in edge_cases]
    compact = [text.replace(": ", ":").replace('"1.5"', "1.5") for text in locations]
    texts = (
        generate_corrupted_texts(location(-0.5, 51.25, 2**40), 2500)
        + locations
        + compact
    )

    def parse(text):
        fields = search_fields.parse_location_fields(text)
        return struct(*(value.alias(name) for name, value in fields.items()))

    # Leading whitespace is insignificant in JSON, but it bypasses the fast path.
    unpadded, padded = (
        evaluate(spark, parse, [pad + text for text in texts]) for pad in ("", " ")
    )
    assert sum(row["street_id"] == 2**40 for row in unpadded) > 100
    assert unpadded == padded


def test_parse_member_requires_well_formed_object(spark):
    texts = [
        *generate_corrupted_texts(
            '{"a": {"b": "c"}, "items": [1, {"d": 2}], "e": 3}', 1500
        ),
        "[]",
        "null",
    ]

    def count_items(document):
        items = document.get("items") if isinstance(document, dict) else None
        return len(items) if isinstance(items, list) else None

    def parse_and_count(text):
        return array_size(json_text.parse_member(text, "items", "array<string>"))

    assert_maps(
        spark,
        parse_and_count,
        {text: count_items(parse_json_or_default(None, text)) for text in texts},
    )


def test_outcome_name_matches_strict_parser(spark):
    texts = generate_corrupted_texts('{"id": "name", "name": "No: action"}', 1000)
    cases = {text: parse_json_or_default({}, text).get("name") for text in texts}
    assert_maps(spark, search_fields.outcome_name, cases)


def test_wkt_round_trip(spark):
    ring = "(0.0 0.0, 5.0E-5 1.0, 1.0 1.0, 0.0 0.0)"
    canonical = [
        f"POLYGON ({ring}, {ring})",
        f"MULTIPOLYGON (({ring}, {ring}), ({ring}))",
    ]
    cases = {text: text for text in canonical} | {
        " polygon(( 0 0 ,5e-05\t+1,\n1. 1,.0 0 ) ) ": f"POLYGON ({ring})",
        "POINT(-1 2)": "POINT (-1.0 2.0)",
    }
    unparseable = [canonical[1][:end] for end in range(len(canonical[1]))] + [
        "POLYGON EMPTY",
        "LINESTRING (0 0, 1 1)",
        "POINT (1 2 3)",
        "POINT (1e999 2)",
        "POLYGON ((0 0, 0 1, 1 1))",
        f"POLYGON ({ring}))",
    ]
    cases |= dict.fromkeys(unparseable)
    assert_maps(spark, lambda text: wkt.to_wkt(wkt.from_wkt(text)), cases)


def test_from_wkt_parses_very_long_ring(spark):
    text = "POLYGON ((" + "".join(f"{n} {n % 7}, " for n in range(100_000)) + "0 0))"
    sizes = evaluate(
        spark, lambda text: size(wkt.from_wkt(text)["polygons"][0][0]), [text]
    )
    assert sizes == [100_001]
