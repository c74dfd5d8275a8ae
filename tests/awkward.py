"""Edge-case tables that violate common assumptions about input data. Added rows are synthetic."""

from datetime import datetime

from beatmart.sources.tables import SCHEMAS
from tests.builders import area, box, make_chunk, location, read_rows, make_search

EDGE_CASE_FORCES = (
    "",
    "North",
    "north ",
    "tŷ/=%",
    "x" * 300,
    "__HIVE_DEFAULT_PARTITION__",
    "😀",
)
# This local time does not exist in London, where the clocks go forward at 01:00 on that date.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 1, 30)


def build_edge_case_tables(data_dir: str) -> dict[str, list[dict]]:
    """Load a folder's tables and inject nulls, duplicates, unusual values and data skew.

    A single hot location accounts for a third of the searches.
    """
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    for name in ("searches_raw", "census_raw", "imd_raw", "lsoa_lookup", "load_log"):
        rows = tables[name]
        nullable_columns = [
            column for column in rows[0] if column not in ("batch_month", "loaded_at")
        ]
        rows += [
            row | {nullable_columns[i % len(nullable_columns)]: None}
            for i, row in enumerate(rows[::7])
        ]
        rows += rows[::11]
    searches = tables["searches_raw"]
    hot_key = {
        "location": searches[0]["location"],
        "force_name": searches[0]["force_name"],
    }
    searches += [row | hot_key for row in searches[::2]]
    searches += [
        make_search(location=location(10.5, 10.5), force_name=force, outcome="\t")
        for force in EDGE_CASE_FORCES
    ]
    searches += [
        make_search(
            location=location(*position),
            datetime=timestamp,
            loaded_at=DST_GAP_TIMESTAMP,
        )
        for position in [
            (10.5, 10.5),
            (10.4, 10.5),
            (10.1, 10.1),
            (179.9999, 5),
            (-179.9999, 5),
        ]
        for timestamp in (
            "2025-03-30T01:30:00Z",
            "2025-03-30 02:30:00",
            "2025-04-06T02:30:00+05:00",
        )
    ]
    tables["lsoa_raw"] += [
        *tables["lsoa_raw"][:3] * 2,
        area(9001, "lake", box(10, 10, 11, 11), box(10.4, 10.4, 10.6, 10.6)[::-1]),
        area(9002, "enclave", box(10.4, 10.4, 10.6, 10.6)),
        area(9003, "enclave", box(10, 10, 10.2, 10.2)),
        area(9004, None, box(9, 9, 12, 12)),
    ]
    tables["search_chunks"] += [
        *tables["search_chunks"][::3],
        make_chunk(9001, 1, [{}, {"Force_Name": "other", "a.b": None, "GENDER": ""}]),
        make_chunk(9004, 1, [{"_force_name": 1, "": 2, "loaded_at": 3}]),
        make_chunk(9002, 3, [{"gender": "Male"}, 5]),
        make_chunk(9003, 9003, [{"gender": "Male"}]),
    ]
    return tables
