"""Parse the cells of a single .xlsx file, the only step for which Spark has no built-in reader."""

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree

# Exceptions raised when reading a truncated, corrupt or non-xlsx file.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

# A cell's 1-based column number, and either its text or its numeric value.
Cell = tuple[int, str | None, float | None]

_BLOCK_BYTES = 1 << 16


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number


class Workbook:
    """An open workbook. ``sheet_names`` lists its sheets in order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        root = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        self._namespace = root.tag.removesuffix("workbook")
        self._shared_texts = []
        members = {}
        for rel in ElementTree.fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        ):
            member = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
            members[rel.attrib["Id"]] = member
            if rel.attrib["Type"].endswith("/sharedStrings"):
                self._shared_texts = [
                    self._text(item) for item in self._children(member, "sst")
                ]
        sheets = [sheet.attrib for sheet in root.iter(f"{self._namespace}sheet")]
        self.sheet_names = [sheet["name"] for sheet in sheets]
        self._sheets = [
            members[sheet[k]] for sheet in sheets for k in sheet if k.endswith("}id")
        ]

    def rows(self, sheet_index: int) -> Iterator[tuple[int, list[Cell]]]:
        """Yield the row number and non-empty cells of each row, skipping empty rows."""
        cell_tag = f"{self._namespace}c"
        value_tag = f"{self._namespace}v"
        row_num, get_col_num = 0, cache(_column_number)
        for row in self._children(self._sheets[sheet_index], "sheetData"):
            row_num = int(row.get("r", row_num + 1))
            col_num, ref, cells = 0, None, []
            for cell in row.findall(cell_tag):
                ref = cell.get("r")
                cell_type = cell.get("t", "n")
                value = cell.findtext(value_tag)
                col_num = get_col_num(ref.rstrip(string.digits)) if ref else col_num + 1
                if cell_type == "n" and value:
                    cells.append((col_num, None, float(value)))
                elif text := self._cell_text(cell, cell_type, value):
                    cells.append((col_num, text, None))
            if ref:
                row_num = int(ref.lstrip(string.ascii_uppercase))
            if cells:
                yield row_num, cells

    def _children(self, member: str, parent_name: str) -> Iterator[ElementTree.Element]:
        """Yield an element's children, parsing incrementally to keep the in-memory tree small."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        parent = []
        with self._archive.open(member) as stream:
            while block := stream.read(_BLOCK_BYTES):
                parser.feed(block)
                parent = next(document.iter(self._namespace + parent_name), [])
                # The last child may continue in the next block.
                yield from parent[:-1]
                del parent[:-1]
        parser.close()
        yield from parent

    def _text(self, item: ElementTree.Element) -> str:
        text_tag = f"{self._namespace}t"
        runs = item.findall(f"{self._namespace}r")
        return "".join([part.findtext(text_tag, "") for part in (item, *runs)])

    def _cell_text(
        self, cell: ElementTree.Element, cell_type: str, value: str | None
    ) -> str | None:
        if cell_type == "s" and value:
            return self._shared_texts[int(value)]
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self._namespace}is")))
        if cell_type == "b" and value:
            return "FALSE" if value == "0" else "TRUE"
        return value
