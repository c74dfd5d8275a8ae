"""Uniqueness, not-null and referential integrity checks.

Each column is read once regardless of the number of checks, because all checks are evaluated from
the value counts of the checked columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    when,
)

from beatmart.operators.columns import literal_frame, union_batches
from beatmart.storage.scratch import materialize

_CHECK_COLUMNS = ["model", "column_name", "check_name"]


@dataclass(frozen=True)
class Key:
    """One or more columns of a model. Composite keys are hyphen-joined, and null if any part is."""

    model: str
    columns: tuple[str, ...]

    def text(self) -> Column:
        """Return the key as a string column."""
        parts = (col(name).cast("string") for name in self.columns)
        return reduce(lambda left, right: concat(left, lit("-"), right), parts)


@dataclass(frozen=True)
class Check:
    """A data quality check on a key, created with ``unique``, ``not_null`` or ``relationship``."""

    name: str
    key: Key
    parent: Key | None = None


def unique(model: str, *columns: str) -> Check:
    """Require non-null key values to be unique."""
    return Check("unique", Key(model, columns))


def not_null(model: str, column: str) -> Check:
    """Require the column to contain no nulls."""
    return Check("not_null", Key(model, (column,)))


def relationship(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Require non-null values to exist in the parent column, which defaults to the same name."""
    return Check(
        "relationships", Key(model, (column,)), Key(parent, (parent_column or column,))
    )


def _index_check_keys(checks: Sequence[Check]) -> dict[Key, int]:
    keys = dict.fromkeys(
        key for check in checks for key in (check.key, check.parent) if key
    )
    return {key: key_id for key_id, key in enumerate(keys)}


def _checks_to_dataframe(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    key_ids = _index_check_keys(checks)
    rows = [
        (
            c.key.model,
            "-".join(c.key.columns),
            c.name,
            key_ids[c.key],
            key_ids.get(c.parent),
        )
        for c in checks
    ]
    schema = "model string, column_name string, check_name string, key int, parent int"
    return literal_frame(next(iter(tables.values())).sparkSession, rows, schema)


def value_counts(
    tables: Mapping[str, DataFrame], key_ids: Mapping[Key, int]
) -> DataFrame:
    """Return ``row_count`` per ``key`` and ``value``. Bigints are grouped as numbers for speed."""
    scans: dict[tuple[str, str], list[Key]] = {}
    for key in key_ids:
        dtypes = dict(tables[key.model].dtypes)
        kind = (
            "number" if [dtypes[name] for name in key.columns] == ["bigint"] else "text"
        )
        scans.setdefault((key.model, kind), []).append(key)

    def unpivot_keys(model: str, kind: str, keys: Sequence[Key]) -> DataFrame:
        values = array(
            *(key.text() if kind == "text" else key.columns[0] for key in keys)
        )
        ids = lit([key_ids[key] for key in keys])
        exploded = tables[model].select(posexplode(values).alias("place", kind))
        return exploded.select(ids[col("place")].alias("key"), kind)

    unpivoted = union_batches(
        *(unpivot_keys(model, kind, keys) for (model, kind), keys in scans.items())
    )
    string_value = coalesce(
        *(col(kind).cast("string") for kind in unpivoted.drop("key").columns)
    )
    counts = unpivoted.groupBy(unpivoted.columns).agg(count("*").alias("row_count"))
    return counts.select("key", string_value.alias("value"), "row_count")


def find_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and violating ``bad_value``, with that value's ``row_count``."""
    counts = materialize(value_counts(tables, _index_check_keys(checks)))
    counts = counts.withColumnRenamed("value", "bad_value")
    check_name = col("check_name")
    is_not_null = col("bad_value").isNotNull()
    is_candidate = (
        when(check_name == "not_null", ~is_not_null)
        .when(check_name == "unique", is_not_null & (col("row_count") > 1))
        .otherwise(is_not_null)
    )
    # Checks without a parent never match in the anti join, so all their candidates are kept.
    parent_values = counts.select(col("key").alias("parent"), "bad_value")
    return (
        counts.join(_checks_to_dataframe(tables, checks), "key")
        .where(is_candidate)
        .join(parent_values, ["parent", "bad_value"], "left_anti")
        .select(*_CHECK_COLUMNS, "bad_value", "row_count")
    )


def build_check_report(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``passed`` flag.

    ``failures`` counts duplicated values for unique checks and violating rows for all others.
    """
    weight = when(col("check_name") == "unique", 1).otherwise(col("row_count"))
    failures = (
        find_violations(tables, checks)
        .groupBy(_CHECK_COLUMNS)
        .agg(F.sum(weight).alias("failures"))
    )
    report = (
        _checks_to_dataframe(tables, checks)
        .select(_CHECK_COLUMNS)
        .join(failures, _CHECK_COLUMNS, "left")
    )
    return report.fillna(0, "failures").withColumn("passed", col("failures") == 0)
