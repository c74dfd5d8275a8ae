"""Read any number of workbooks as cells or as a single table.

Executors parse one file at a time into sheet rows. Header alignment, type inference and pivoting
run as DataFrame operations across all files.
"""

import logging
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    nullif,
    rint,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatmart.functions.evaluation import let, evaluate_once
from beatmart.functions.names import deduplicate_column_names, header_column_name
from beatmart.operators.columns import (
    OTHER_KEYS,
    STORAGE_TYPES,
    select_column_keys,
    storage_type,
)
from beatmart.operators.joins import broadcast_if_small, materialize_with_stats
from beatmart.session import ship_module_by_value
from beatmart.sources import xlsx
from beatmart.storage.reports import to_load_report_items
from beatmart.storage.scratch import materialize_with_aggregates

logger = logging.getLogger(__name__)
ship_module_by_value(__name__)
ship_module_by_value(xlsx.__name__)

_CELL = pa.struct(
    {
        "sheet_column": pa.int32(),
        "text_value": pa.string(),
        "number_value": pa.float64(),
        "header": pa.string(),
    }
)
_SHEET_ROW = pa.struct(
    {
        "file_name": pa.string(),
        "subject": pa.string(),
        "problem": pa.string(),
        "sheet_index": pa.int32(),
        "sheet_name": pa.string(),
        "sheet_row": pa.int32(),
        "is_header": pa.bool_(),
        "cells": pa.list_(_CELL),
    }
)
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SheetLayout:
    """Location of a workbook's data: the 0-based sheet index and the 1-based header row."""

    sheet_index: int = 0
    header_row: int = 1


LAYOUTS = {
    "census": SheetLayout(3, 5),
    "imd": SheetLayout(1, 1),
    "lookup": SheetLayout(0, 1),
}


def read_workbooks(spark: SparkSession, path: str, subject: str) -> DataFrame:
    """Recursively read a directory's .xlsx files into the schema of the ``workbooks`` table."""
    reader = spark.read.format("binaryFile")
    files = reader.options(pathGlobFilter="*.xlsx", recursiveFileLookup=True).load(path)
    return files.select(
        col("path").alias("file_name"),
        lit(subject).alias("subject"),
        col("content").alias("file_bytes"),
    )


def _sheet_rows(content: bytes, layout: SheetLayout | None) -> Iterator[tuple]:
    workbook = xlsx.Workbook(content)
    if layout and layout.sheet_index >= len(workbook.sheet_names):
        raise LookupError(f"The workbook has no sheet {layout.sheet_index + 1}")
    header_row = layout.header_row if layout else 0
    for index in [layout.sheet_index] if layout else range(len(workbook.sheet_names)):
        headers = {}
        for row_num, cells in workbook.rows(index):
            if row_num == header_row:
                headers = {
                    col_num: text or f"{value:.15g}" for col_num, text, value in cells
                }
            if row_num >= header_row:
                row_cells = [(*cell, headers.get(cell[0])) for cell in cells]
                yield index, workbook.sheet_names[
                    index
                ], row_num, row_num == header_row, row_cells
        if layout and not headers:
            yield index, workbook.sheet_names[index], header_row, True, []


def _file_batches(
    file_name: str, subject: str, content: bytes, layout: SheetLayout | None
) -> list[pa.RecordBatch]:
    """Return all of a file's rows, or a single error row if any part of it fails to parse.

    Until parsing completes, rows are buffered as Arrow batches to reduce memory usage.
    """
    rows = ((file_name, subject, None, *row) for row in _sheet_rows(content, layout))
    try:
        arrays = [
            pa.array(batch, _SHEET_ROW) for batch in batched(rows, _ROWS_PER_BATCH)
        ]
    except xlsx.READ_ERRORS as error:
        error_row = {"file_name": file_name, "subject": subject, "problem": repr(error)}
        arrays = [pa.array([error_row], _SHEET_ROW)]
    return [pa.RecordBatch.from_struct_array(array) for array in arrays]


def scan_rows(
    workbooks: DataFrame, layouts: Mapping[str, SheetLayout] | None = None
) -> DataFrame:
    """Return one row per non-empty sheet row, or one with ``problem`` set per unreadable file.

    With ``layouts``, only the data sheets of those subjects are read, starting at the header row,
    and each cell includes its ``header``. Every readable file then has a header row, even if empty.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in zip(*batch.columns):
                file_name, subject, content = (value.as_py() for value in file)
                layout = layouts[subject] if layouts else None
                yield from _file_batches(file_name, subject, content, layout)

    if layouts:
        workbooks = workbooks.where(col("subject").isin(list(layouts)))
    files = workbooks.select("file_name", "subject", "file_bytes")
    return files.mapInArrow(parse_workbooks, from_arrow_schema(pa.schema(_SHEET_ROW)))


def materialize_sheet_rows(
    workbooks: DataFrame, layouts: Mapping[str, SheetLayout] | None = None
) -> DataFrame:
    """Materialize the output of ``scan_rows`` and log a warning if any file is unreadable."""
    df, stats = materialize_with_aggregates(
        scan_rows(workbooks, layouts), unreadable=count("problem")
    )
    if stats["unreadable"]:
        logger.warning("%d workbooks cannot be read", stats["unreadable"])
    return df


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode the output of ``scan_rows`` into one row per cell."""
    location_cols = ["file_name", "sheet_index", "sheet_name", "sheet_row"]
    return df.select(*location_cols, inline("cells")).drop("header")


def get_read_errors(df: DataFrame) -> DataFrame:
    """Return the files that ``scan_rows`` could not read, with their errors."""
    return df.where(col("problem").isNotNull()).select("file_name", "problem")


def cell_under(header: str) -> Column:
    """Return a data row's leftmost cell with exactly this header, or null if there is none."""
    return get("cells", array_position("cells.header", header).cast("int") - 1)


def _cell_as_long(cell: Column) -> Column:
    number = cell["number_value"]
    return when(number == rint(number), number.try_cast("long"))


def cell_text(cell: Column) -> Column:
    """Return a cell's text, or its number formatted as a spreadsheet would display it."""
    number_strings = _cell_as_long(cell).cast("string"), cell["number_value"].cast(
        "string"
    )
    return coalesce(cell["text_value"], *number_strings)


def _cleaned_headers() -> Column:
    return transform("cells.header", lambda header: header_column_name(header))


def cleaned_headers_collide() -> Column:
    """Check whether two cells of a header row have the same cleaned name."""
    return array_distinct(_cleaned_headers()) != _cleaned_headers()


def _deduplicate_cells_by_header(df: DataFrame) -> DataFrame:
    """In files whose cleaned headers collide, keep each row's leftmost cell per cleaned name."""
    files = df.where(col("is_header") & cleaned_headers_collide()).select("file_name")
    collisions = broadcast_if_small(files.withColumn("collides", lit(True)))

    def keep_first(names: Column) -> Column:
        return F.filter("cells", lambda _, i: array_position(names, names[i]) == i + 1)

    cells = when(col("collides"), let(_cleaned_headers(), keep_first)).otherwise(
        col("cells")
    )
    return (
        df.join(collisions, "file_name", "left")
        .withColumn("cells", cells)
        .drop("collides")
    )


@dataclass(frozen=True)
class DataSheets:
    """The data sheets of a set of workbooks, along with any rejected files."""

    rows: DataFrame
    problems: DataFrame
    clean_names: bool

    @classmethod
    def read(
        cls,
        workbooks: DataFrame,
        layouts: Mapping[str, SheetLayout],
        clean_names: bool = False,
    ) -> "DataSheets":
        """Parse the files once. With ``clean_names``, use cleaned headers as column names."""
        df = materialize_sheet_rows(workbooks, layouts)
        return cls(df.where(col("problem").isNull()), get_read_errors(df), clean_names)

    def with_one_cell_per_name(self) -> "DataSheets":
        """Deduplicate each row's cells by cleaned header, so the row counts once per name."""
        return replace(self, rows=_deduplicate_cells_by_header(self.rows))

    def without_files(self, reject_condition: Column, reason: str) -> "DataSheets":
        """Exclude and report the files whose header row matches ``reject_condition``."""
        invalid_df = self.rows.where(col("is_header") & reject_condition)
        rejected = materialize_with_stats(
            invalid_df.select("file_name", lit(reason).alias("problem"))
        )
        if rejected.rows == 0:
            return self
        logger.warning("%d workbooks are left out: %s", rejected.rows, reason)
        valid_df = self.rows.join(rejected.for_join(), "file_name", "left_anti")
        return replace(
            self, rows=valid_df, problems=self.problems.union(rejected.frame)
        )

    def data_rows(self) -> DataFrame:
        """Return the rows below the headers."""
        return self.rows.where(~col("is_header"))

    def items(self) -> DataFrame:
        """Return one load report item per file, with its data row count and header count."""
        is_header = col("is_header")
        file_stats = self.rows.groupBy("file_name").agg(
            count_if(~is_header).alias("rows"),
            F.max(when(is_header, size("cells"))).alias("headers"),
        )
        files = file_stats.unionByName(self.problems, allowMissingColumns=True)
        return to_load_report_items(
            files, *map(col, ("file_name", "problem", "rows", "headers"))
        )

    def column_types(self) -> DataFrame:
        """Infer each subject's columns and their storage types.

        An integer column is a NUMBER only if every data row has a value; with nulls it is a FLOAT.
        Each column also lists its source ``headers`` and its mean ``position`` in the sheets.
        """
        cell, is_data = col("cell"), ~col("is_header")
        aggs = {
            "filled_rows": count_if(is_data),
            "numbers": count_if(is_data & cell["number_value"].isNotNull()),
            "wholes": count_if(is_data & _cell_as_long(cell).isNotNull()),
            "cells": count("*"),
            "positions": F.sum(cell["sheet_column"]),
        }
        header = col("header")
        column_name = header_column_name(header) if self.clean_names else header
        column_stats = (
            self.rows.select("subject", "is_header", explode("cells").alias("cell"))
            .groupBy("subject", cell["header"].alias("header"))
            .agg(*(expr.alias(name) for name, expr in aggs.items()))
            .select("*", evaluate_once(column_name.alias("column_name")))
            .where(col("column_name") != "")
            .groupBy("subject", "column_name")
            .agg(
                collect_list(header).alias("headers"),
                *(F.sum(c).alias(c) for c in aggs),
            )
        )
        row_counts = self.rows.groupBy("subject").agg(count_if(is_data).alias("rows"))
        non_null_count = col("filled_rows")
        dtype = storage_type(
            col("wholes") == col("rows"), col("numbers") == non_null_count
        )
        return column_stats.join(row_counts, "subject").select(
            "subject",
            "column_name",
            dtype.alias("storage_type"),
            "filled_rows",
            (col("rows") - non_null_count).alias("null_rows"),
            "headers",
            (col("positions") / col("cells")).alias("position"),
        )

    def table(self, expected: Collection[str] = ()) -> DataFrame:
        """Pivot one subject's data rows to a typed column per header, regardless of its position.

        When headers differ only in case, an ``expected`` one keeps its name, or failing that the
        one with the most values. The others get a numeric suffix.
        """
        is_expected = col("column_name").isin(list(expected))
        priority_order = is_expected.desc(), desc("filled_rows"), "column_name"
        columns, has_extra_columns = select_column_keys(
            self.column_types(), *priority_order
        )
        named_cols = zip(
            columns, deduplicate_column_names(column.column_name for column in columns)
        )
        ordered_cols = sorted(
            named_cols, key=lambda pair: (pair[0].position, pair[0].column_name)
        )
        cell_cols = (
            coalesce(*map(cell_under, column.headers)) for column, _ in ordered_cols
        )
        df = self.data_rows().select(
            "cells", *(c.alias(f"_{i}") for i, c in enumerate(cell_cols))
        )

        def cast_cell(cell: Column, dtype: str) -> Column:
            if dtype == "STRING":
                return cell_text(cell)
            return cell["number_value"].cast(STORAGE_TYPES[dtype])

        output_cols = [
            cast_cell(col(f"_{index}"), column.storage_type).alias(name)
            for index, (column, name) in enumerate(ordered_cols)
        ]
        if has_extra_columns:
            (name,) = deduplicate_column_names(
                [OTHER_KEYS], taken=(name for _, name in ordered_cols)
            )
            headers = [header for column in columns for header in column.headers]
            output_cols.append(_extra_cells_json(headers).alias(name))
        return df.select(output_cols)


def _extra_cells_json(headers: list[str]) -> Column:
    """Serialize a row's cells not covered by ``headers`` as a JSON array of [header, text]."""
    extra_cells = F.filter("cells", lambda cell: ~cell["header"].isin(headers))
    pairs = transform(
        extra_cells, lambda cell: F.array(cell["header"], cell_text(cell))
    )
    return nullif(to_json(pairs), lit("[]"))
