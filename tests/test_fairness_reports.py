"""Tests for disclosure control and veil-of-darkness detection of a simulated effect."""

import random
from collections import defaultdict
from itertools import product

from beatmart.operators.columns import literal_frame
from beatmart.plans.staging import type_searches
from beatmart.reports.daylight import veil_of_darkness
from beatmart.reports.disclosure import suppress_small_counts
from beatmart.reports.queries import publishable_area_counts
from tests.builders import frame, location, make_search
from tests.support import sorted_rows


def index_by_area(published_df) -> dict[str, tuple]:
    areas = defaultdict(tuple)
    for code, *cell in sorted_rows(published_df):
        areas[code] += (tuple(cell),)
    return areas


def test_suppressed_counts_cannot_be_narrowed_using_suppression_rule(spark):
    """Publish every combination of counts and compare the inputs that give identical output."""
    bands = "abcd"
    inputs = {str(counts): counts for counts in product(range(7), repeat=4)}
    cells = [
        (code, *cell)
        for code, row in inputs.items()
        for cell in zip(bands, row)
        if cell[1]
    ]
    counts = literal_frame(
        spark, cells, "lsoa_code string, broad_sde string, searches long"
    )
    codes = literal_frame(spark, [(code,) for code in inputs], "lsoa_code string")
    inputs_by_output = defaultdict(list)
    for code, output in index_by_area(
        suppress_small_counts(counts, codes, bands)
    ).items():
        inputs_by_output[output].append(inputs[code])

    assert sum(map(len, inputs_by_output.values())) == len(inputs)
    for output, candidates in inputs_by_output.items():
        for (_, searches, suppressed, _), values in zip(
            output, zip(*candidates), strict=True
        ):
            assert set(values) == (set(range(5)) if suppressed else {searches})


def test_suppressed_counts_in_sample_data_cannot_be_inferred_from_totals(spark, data):
    areas = index_by_area(publishable_area_counts(spark, data))
    with_total = [cells for cells in areas.values() if cells[0][-1] is not None]
    assert len(with_total) > len(areas) / 2
    for cells in with_total:
        num_others = sum(suppressed for _, _, suppressed, _ in cells) - 1
        residual = cells[0][-1] - sum(searches or 0 for _, searches, _, _ in cells)
        assert num_others < 0 or all(
            0 <= residual - value <= 4 * num_others for value in range(5)
        )


def test_veil_of_darkness_distinguishes_daylight_from_time_of_day(spark):
    rng, searches = random.Random(0), []
    for force, _ in product(["by sight", "by clock", "neither"], range(2000)):
        # In London both hours are light in June and dark in December. Summer has more early shifts.
        month = rng.choice(["06", "12"])
        hour = 18 if rng.random() < (0.8 if month == "06" else 0.2) else 20
        has_effect = {
            "by sight": month == "06",
            "by clock": hour == 18,
            "neither": False,
        }[force]
        ethnicity = "Black" if rng.random() < (0.4 if has_effect else 0.25) else "White"
        fields = {
            "datetime": f"2024-{month}-20T{hour}:10:00",
            "location": location(0.1, 51.5),
        }
        searches.append(
            make_search(force_name=force, officer_defined_ethnicity=ethnicity, **fields)
        )

    actual = veil_of_darkness(
        type_searches(frame(spark, "searches_raw", searches))
    ).collect()
    assert len(actual) == 3
    for row in actual:
        has_daylight_effect = row.force_name == "by sight"
        assert row.verdict == (
            "more by daylight" if has_daylight_effect else "no evidence"
        )
        assert row.low < (2 if has_daylight_effect else 1) < row.high
