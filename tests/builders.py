"""Builders for small test inputs. All searches, places and people are fictional."""

import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from beatmart.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame with an input table's schema, filling omitted columns with null."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given tables to a data folder, creating empty tables for the rest."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def location(lon, lat, street_id=1, name="Near High Street") -> str:
    street = {"id": street_id, "name": name}
    return json.dumps({"latitude": str(lat), "street": street, "longitude": str(lon)})


def make_search(**fields) -> dict:
    return {
        "involved_person": "true",
        "officer_defined_ethnicity": "White",
        "datetime": "2024-03-04T12:00:00+00:00",
        "location": location(0.5, 0.5),
        "force_name": "north",
        "batch_month": "2024-03",
        "loaded_at": datetime(2024, 5, 1),
    } | fields


def box(west, south, east, north) -> list[tuple]:
    """Return a bounding box as a closed clockwise ring."""
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


def wkt(*rings: Sequence[tuple]) -> str:
    polygons = ["((" + ", ".join(f"{x} {y}" for x, y in ring) + "))" for ring in rings]
    return (
        f"POLYGON {polygons[0]}"
        if len(rings) == 1
        else f"MULTIPOLYGON ({', '.join(polygons)})"
    )


def area(fid: int, code: str | None, *rings: Sequence[tuple]) -> dict:
    return {"fid": fid, "lsoa21cd": code, "geometry_wkt": wkt(*rings)}


def fetch(fetch_id: int, force: str, month: str, attempt=1, status=200) -> dict:
    unit = {"force_name": force, "batch_month": month}
    return {"fetch_id": fetch_id, **unit, "attempt": attempt, "http_status": status}


def make_chunk(chunk_id: int, fetch_id: int, body) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"chunk_id": chunk_id, "fetch_id": fetch_id, "body": text}


def make_feature(fid: int, geometry=None, **attributes) -> dict:
    return {
        "attributes": {"FID": fid, "LSOA21CD": f"A{fid}"} | attributes,
        "geometry": geometry,
    }


def make_boundary_responses(*responses: tuple) -> list[dict]:
    """Build boundary response rows from (layer, offset, body) tuples given in arrival order.

    An offset of None denotes a count request.
    """
    return [
        {
            "response_id": response_id,
            "layer": layer,
            "request_kind": "count" if offset is None else "page",
            "result_offset": offset,
            "attempt": 1,
            "http_status": 200,
            "body": body if isinstance(body, str) else json.dumps(body),
        }
        for response_id, (layer, offset, body) in enumerate(responses)
    ]


def make_layer_responses(layer: str, *features: dict) -> list[tuple]:
    return [(layer, None, {"count": len(features)}), (layer, 0, {"features": features})]


def _sheet_xml(rows: Sequence[Sequence] | str) -> str:
    if isinstance(rows, str):
        return rows

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"{chr(65 + column_index)}{row_number}", value)
            for column_index, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
        if row
    )


def workbook(
    file_name: str, subject: str, *sheets: Sequence[Sequence] | str, shared: str = ""
) -> dict:
    """Build a ``workbooks`` row. Each sheet is given as rows of values or as raw row XML."""
    buffer = io.BytesIO()
    sheets_xml = ""
    relationships_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/texts.xml"/>'
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, rows in enumerate(sheets):
            sheet_path = f"worksheets/sheet{len(sheets) - index}.xml"
            sheets_xml += f'<sheet name="Tab {index}" r:id="r{index}"/>'
            relationships_xml += f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{sheet_path}"/>'
            body = f"<sheetData>{_sheet_xml(rows)}</sheetData>"
            archive.writestr(
                f"xl/{sheet_path}",
                f'<worksheet xmlns="{_SPREADSHEET_NS}">{body}</worksheet>',
            )
        workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/texts.xml", f'<sst xmlns="{_SPREADSHEET_NS}">{shared}</sst>'
        )
    return {"file_name": file_name, "subject": subject, "file_bytes": buffer.getvalue()}
