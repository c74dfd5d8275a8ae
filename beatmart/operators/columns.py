"""Column utilities, mainly for DataFrames whose schema is not known in advance."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    lit,
    shiftleft,
    shiftright,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from beatmart.functions.casts import to_real, to_whole
from beatmart.functions.evaluation import evaluate_once
from beatmart.functions.names import column

logger = logging.getLogger(__name__)

# Storage types for inferred columns.
STORAGE_TYPES = {"NUMBER": "bigint", "FLOAT": "double", "STRING": "string"}
# Config key and default for the maximum number of source keys that get their own column.
MAX_COLUMNS_CONF = ("spark.beatmart.maxColumns", "16384")
# Overflow column that stores the values of all remaining keys as JSON.
OTHER_KEYS = "other_keys"


def storage_type(all_integers: Column, all_numeric: Column) -> Column:
    """Return the narrowest of the ``STORAGE_TYPES`` that fits a column."""
    return when(all_integers, "NUMBER").when(all_numeric, "FLOAT").otherwise("STRING")


def get_max_columns(spark: SparkSession) -> int:
    """Return the maximum number of source keys that become columns."""
    return int(spark.conf.get(*MAX_COLUMNS_CONF))


def select_column_keys(
    keys_df: DataFrame, *order_by: Column | str
) -> tuple[list[Row], bool]:
    """Given one row per key, return the rows that get a column and whether any keys overflow.

    On overflow, the caller must store the remaining keys' values in ``OTHER_KEYS``.
    """
    limit = get_max_columns(keys_df.sparkSession)
    rows = keys_df.orderBy(*order_by).take(limit + 1)
    if len(rows) > limit:
        logger.warning(
            "The source has over %d keys; the rest are kept in %s", limit, OTHER_KEYS
        )
    return rows[:limit], len(rows) > limit


def column_or_null(df: DataFrame, name: str) -> Column:
    """Return the column with this exact name, or a null string column if it is missing."""
    return column(name) if name in df.columns else lit(None).cast("string")


def cast_columns(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> list[Column]:
    """Cast columns to ``string``, ``double`` or ``long`` and alias them, falling back to null."""
    casts = {
        "string": lambda value: value.cast("string"),
        "double": to_real,
        "long": to_whole,
    }
    return [
        casts[dtype](column_or_null(df, source)).alias(name)
        for name, (source, dtype) in columns.items()
    ]


def select_non_null(
    df: DataFrame, required: Sequence[str], *others: Column | str
) -> DataFrame:
    """Select the required and other columns, dropping rows where any required column is null.

    Unlike a plain filter, this avoids evaluating a derived column in both filter and projection.
    """
    return df.select(evaluate_once(*required, *others)).dropna(subset=list(required))


def add_other_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column with ``other_``, for the right side of a pairwise join."""
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType))


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string, mapping NaN to null and serializing nested values as JSON."""
    if _is_nested(data_type):
        return to_json(value, {"ignoreNullFields": "false"})
    if isinstance(data_type, (FloatType, DoubleType)):
        value = when(~isnan(value), value)
    return value.cast("string")


def nested_as_json(df: DataFrame) -> DataFrame:
    """Serialize struct, array and map columns as JSON strings, preserving null fields."""
    nested = [field for field in df.schema if _is_nested(field.dataType)]
    return df.withColumns({f.name: as_text(column(f.name), f.dataType) for f in nested})


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null and widening mismatched types."""
    types_by_column: dict[str, set[str]] = {}
    for batch in batches:
        for name, dtype in batch.dtypes:
            types_by_column.setdefault(name.lower(), set()).add(dtype)

    def widen_column(name: str) -> Column:
        dtypes = types_by_column[name.lower()]
        if len(dtypes) == 1:
            return column(name)
        all_numeric = dtypes <= {"int", "bigint", "float", "double"}
        return column(name).cast("double" if all_numeric else "string").alias(name)

    aligned = (
        batch.select([widen_column(name) for name in batch.columns])
        for batch in batches
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a local relation from a few config rows, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def pack_small_columns(
    df: DataFrame, max_values: Mapping[str, int]
) -> tuple[DataFrame, dict[str, Column]]:
    """Bit-pack flags and small integers into one column, as each takes eight bytes in a shuffle.

    Each named column must be null or between 0 and its ``max_values`` entry. Return the packed
    DataFrame and the expressions that unpack it. Columns that do not fit are left unchanged.
    """
    dtypes = dict(df.dtypes)
    packed = lit(0).cast("long")
    unpack_exprs = {}
    bit_offset = 0
    for name, max_value in max_values.items():
        bit_width = (max_value + 1).bit_length()
        if bit_offset + bit_width < 64:
            packed += shiftleft(
                coalesce(col(name).cast("long") + 1, lit(0)), bit_offset
            )
            encoded = shiftright("_packed", bit_offset).bitwiseAND((1 << bit_width) - 1)
            unpack_exprs[name] = when(encoded > 0, encoded - 1).cast(dtypes[name])
            bit_offset += bit_width
    return df.withColumn("_packed", packed).drop(*unpack_exprs), unpack_exprs
