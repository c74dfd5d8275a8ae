"""Column name normalization for source keys and headers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_replace, replace, translate, upper


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def attribute_column_name(key: Column) -> Column:
    """Normalize a feature attribute key to a column name: ``Map Sheet`` becomes ``MAP_SHEET``."""
    return translate(replace(upper(key), lit("__"), lit("_")), " ", "_")


def header_column_name(header: Column) -> Column:
    """Normalize a sheet header to a column name: ``Income, low (%)`` becomes ``INCOME_LOW_PCT``."""
    stripped = regexp_replace(header, r"(?U)^\s+|\s+$", "")
    return replace(translate(upper(stripped), " (),", "_"), lit("%"), lit("PCT"))


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Add numeric suffixes to names that collide with an earlier name or ``taken``, ignoring case."""
    seen = {name.lower() for name in taken}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        result.append(candidate)
    return result
