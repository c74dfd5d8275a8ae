import html
import io
import re
import zipfile
from collections import defaultdict

import pytest

from beatmart.loads import queries
from beatmart.sources.workbooks import (
    LAYOUTS,
    explode_cells,
    get_read_errors,
    scan_rows,
)
from tests.builders import frame, read_rows, workbook
from tests.support import assert_same_rows, sorted_rows

CODE = "LSOA code (2021)"
RANK = "Index of Multiple Deprivation (IMD) Rank (where 1 is most deprived)"


def parse_cells_with_regex(content: bytes):
    """Yield a workbook's cells using a naive regex parser, as an independent reference."""

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t\b[^>]*>(.*?)</t>", xml, re.S)))

    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    rels_xml = parts["xl/_rels/workbook.xml.rels"]
    targets = dict(re.findall(r'Id="(\w+)"[^>]*Target="([^"]+)"', rels_xml))
    sheets = re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    cell_pattern = re.compile(r'<c r="([A-Z])(\d+)"([^>]*)>(.*?)</c>', re.S)
    for sheet_index, (name, rel_id) in enumerate(sheets):
        for column_letter, row, attrs, body in cell_pattern.findall(
            parts[f"xl/{targets[rel_id]}"]
        ):
            if attrs:
                value = extract_text(
                    shared_strings[int(body[3:-4])] if '"s"' in attrs else body
                )
            else:
                value = float(body[3:-4])
            yield sheet_index, html.unescape(name), int(row), ord(
                column_letter
            ) - 64, value


@pytest.fixture(scope="module")
def cells(data) -> list[tuple]:
    files = read_rows(data, "workbooks")
    return [
        (file["subject"], file["file_name"], *cell)
        for file in files
        if zipfile.is_zipfile(io.BytesIO(file["file_bytes"]))
        for cell in parse_cells_with_regex(file["file_bytes"])
    ]


def clean(header: str) -> str:
    return re.sub(r"[(),]", "", "_".join(header.strip().upper().split(" "))).replace(
        "%", "PCT"
    )


def records(cells, subject: str, normalize_header=str) -> list[dict]:
    layout = LAYOUTS[subject]
    headers = {}
    rows = defaultdict(dict)
    for cell_subject, file, index, _, row, column, value in cells:
        if (cell_subject, index, row) == (
            subject,
            layout.sheet_index,
            layout.header_row,
        ):
            headers[file, column] = normalize_header(value)
        elif (cell_subject, index) == (
            subject,
            layout.sheet_index,
        ) and row > layout.header_row:
            rows[file, row][headers[file, column]] = value
    return list(rows.values())


def test_parses_all_cell_types_and_reports_corrupt_files(spark):
    shared_strings = (
        "<si><r><t> a&amp;</t></r><r><t>b </t></r><rPh><t>reading aid</t></rPh></si>"
    )
    shared_strings += "<si><t/></si>"
    rows_xml = (
        '<row r="7"><c r="C7" t="s"><v>0</v></c><c t="str"><f>A1</f><v>12</v></c>'
        '<c r="E7" s="1"/><c r="F7" t="s"><v>1</v></c><c r="AB7"><v>1E-3</v></c></row>'
        '<row><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c></row>'
    )
    valid = workbook("good", "any", rows_xml, shared=shared_strings)
    # Synthetic corruption: one truncated file, and one where only the second sheet is malformed.
    truncated = valid | {
        "file_name": "cut off",
        "file_bytes": valid["file_bytes"][:200],
    }
    partially_corrupt = workbook("half", "any", [["x"]], "<row><c>")
    scanned_df = scan_rows(
        frame(spark, "workbooks", [valid, truncated, partially_corrupt])
    )
    expected = [(7, 3, " a&b ", None), (7, 4, "12", None), (7, 28, None, 0.001)]
    expected += [(8, 1, "TRUE", None), (8, 2, "#N/A", None)]
    assert_same_rows(
        explode_cells(scanned_df), [("good", 0, "Tab 0", *cell) for cell in expected]
    )
    assert [name for name, _ in sorted_rows(get_read_errors(scanned_df))] == [
        "cut off",
        "half",
    ]


def test_sheet_spanning_multiple_blocks_is_read_in_full(spark):
    rows = [[f"area {i}", i] for i in range(25_000)]
    cells_df = explode_cells(
        scan_rows(frame(spark, "workbooks", [workbook("long", "any", rows)]))
    )
    numbers_df = cells_df.where("sheet_column = 2").select("sheet_row", "number_value")
    assert_same_rows(numbers_df, [(i + 1, float(i)) for i in range(25_000)])
