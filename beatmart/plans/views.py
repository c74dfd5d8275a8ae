"""Spark SQL definitions of the staging views, since only SQL views can be persisted in a catalog.

The views return the same rows as the functions in ``staging`` and share their regex patterns, but
omit their fast paths for common input formats.
"""

from collections.abc import Collection, Mapping

from beatmart.functions.casts import DECIMAL_PATTERN, ISO_TIMESTAMP_PATTERN
from beatmart.functions.json_text import STRICT_JSON_OPTIONS
from beatmart.functions.search_fields import LOCATION_SCHEMA
from beatmart.functions.wkt import POLYGON_SEPARATOR_PATTERN, RING_PATTERN, WKT_PATTERN
from beatmart.plans.staging import FLAGS, COLUMN_RENAMES, STAGED_SEARCH_COLUMNS

_STRICT = "map({})".format(
    ", ".join(f"'{name}', '{value}'" for name, value in STRICT_JSON_OPTIONS.items())
)


def _to_double_sql(value: str) -> str:
    number = f"try_cast({value} AS double)"
    is_decimal = rf"string({value}) RLIKE r'^\s*+{DECIMAL_PATTERN}\s*+$'"
    return f"CASE WHEN {is_decimal} AND abs({number}) < double('inf') THEN {number} END"


def _to_long_sql(value: str) -> str:
    return f"try_cast(try_cast(string({value}) AS decimal(38, 0)) AS long)"


def _parse_json_object_sql(text: str, schema: str) -> str:
    with_sentinel = (
        f"""from_json(concat('[', {text}, ',"end"]'), 'array<string>', {_STRICT})"""
    )
    is_object = (
        rf"{text} RLIKE r'^\s*\{{' AND slice({with_sentinel}, 2, 2) <=> array('end')"
    )
    return f"CASE WHEN {is_object} THEN from_json({text}, '{schema}', {_STRICT}) END"


def _stage_searches_sql(raw_table: str) -> str:
    timestamp_text = (
        f"translate(regexp_extract(datetime, r'{ISO_TIMESTAMP_PATTERN}'), ',', '.')"
    )
    column_exprs = {
        **COLUMN_RENAMES,
        **{
            name: f"try_cast({raw_name} AS boolean)" for name, raw_name in FLAGS.items()
        },
        "search_date": f"try_cast({timestamp_text} AS timestamp_ntz)",
        "lat": _to_double_sql("_place.latitude"),
        "lon": _to_double_sql("_place.longitude"),
        "street_id": _to_long_sql("_place.street.id"),
        "street_name": "_place.street.name",
        "search_outcome": f"({_parse_json_object_sql('outcome_object', 'name string')}).name",
    }
    select_list = ", ".join(
        f"{column_exprs.get(name, name)} AS {name}" for name in STAGED_SEARCH_COLUMNS
    )
    location_expr = _parse_json_object_sql("location", LOCATION_SCHEMA)
    return f"SELECT {select_list} FROM (SELECT *, {location_expr} AS _place FROM {raw_table})"


def _stage_boundaries_sql(raw_table: str) -> str:
    return rf"""
        WITH parsed AS (
            SELECT *, CASE WHEN geometry_wkt RLIKE r'{WKT_PATTERN}' THEN
                transform(split(geometry_wkt, r'{POLYGON_SEPARATOR_PATTERN}'), polygon ->
                    transform(regexp_extract_all(polygon, r'{RING_PATTERN}'), ring ->
                        transform(split(ring, r'\s*,\s*'), pair -> named_struct(
                            'lon', double(split(pair, r'\s+')[0]),
                            'lat', double(split(pair, r'\s+')[1])))))
                END AS polygons
            FROM {raw_table}
        )
        SELECT fid, lsoa21cd AS lsoa_code, lsoa21nm AS lsoa_name, lat, lon,
            CASE WHEN forall(flatten(polygons), ring -> ring[0] = element_at(ring, -1)
                AND forall(ring, p -> greatest(abs(p.lon), abs(p.lat)) < double('inf')))
            THEN struct(upper(regexp_extract(geometry_wkt, '([A-Za-z]+)')) AS kind, polygons)
            END AS lsoa_polygon
        FROM parsed"""


def cast_columns_sql(
    table: str, existing_columns: Collection[str], column_specs: Mapping[str, tuple]
) -> str:
    """Build a subquery equivalent to ``cast_columns`` for a table with ``existing_columns``."""
    casts = {
        "string": "string({})".format,
        "double": _to_double_sql,
        "long": _to_long_sql,
    }
    select_exprs = (
        f"{casts[data_type](f'`{source}`' if source in existing_columns else 'NULL')} AS {name}"
        for name, (source, data_type) in column_specs.items()
    )
    return f"(SELECT {', '.join(select_exprs)} FROM {table})"


def staging_statements(raw_tables: Mapping[str, str]) -> dict[str, str]:
    """Return each staging view's query. ``raw_tables`` maps table names to ``FROM`` expressions."""
    return {
        "stg_stop_search": _stage_searches_sql(raw_tables["searches_raw"]),
        "stg_lsoa": _stage_boundaries_sql(raw_tables["lsoa_raw"]),
        "stg_imd": f"""
            SELECT lsoa_code_2021 AS lsoa21cd, lsoa_name_2021 AS lsoa21nm, imd_rank, imd_decile
            FROM {raw_tables["imd_raw"]}""",
        "stg_demographics": f"""
            SELECT lsoa21cd AS lsoa_code, ethnic_group AS eg,
                zeroifnull(sum(residents)) AS pop_count
            FROM {raw_tables["census_raw"]}
            WHERE lsoa21cd IS NOT NULL AND ethnic_group IS NOT NULL
            GROUP BY lsoa21cd, ethnic_group""",
    }
