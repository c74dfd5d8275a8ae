"""Skew-aware joins that base broadcast decisions on measured sizes.

Spark's estimates use compressed file sizes and ignore the rows added by ``explode``, so they can
be far too low. Where that could matter, one side is measured and the join gets an explicit hint.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from beatmart.functions.names import column
from beatmart.functions.rates import total
from beatmart.session import shuffle_partitions
from beatmart.storage.scratch import materialize_with_aggregates

# Config keys and defaults: the maximum size in bytes of a broadcast or per-task hash table, and
# the row count at or below which a key is never salted.
BROADCAST_BYTES = ("spark.beatmart.broadcastBytes", str(64 << 20))
HOT_KEY_ROWS = ("spark.beatmart.hotKeyRows", "100000")

_WORD_BYTES = 8
_SALTS_PER_TASK = 4


def fits_broadcast_threshold(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether a size is within ``spark.beatmart.broadcastBytes``."""
    return size_bytes <= int(spark.conf.get(*BROADCAST_BYTES))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size of a value in Spark's internal row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        field_sizes = (
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        data_bytes = lit(sum(field_sizes, _WORD_BYTES))
    elif not isinstance(data_type, ArrayType):
        return _WORD_BYTES
    elif isinstance(element_type := data_type.elementType, NumericType):
        data_bytes = array_size(value) * _WORD_BYTES
    else:
        data_bytes = aggregate(
            value, lit(0), lambda acc, x: acc + _estimate_size_bytes(x, element_type)
        )
    return coalesce(data_bytes, lit(0)) + 2 * _WORD_BYTES


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that neither side of the next join is broadcast."""
    return df.hint("merge")


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count, size in bytes and other aggregates."""

    frame: DataFrame
    rows: int
    size: int
    aggregates: Mapping[str, Any]
    limit: float = math.inf

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size <= self.limit and fits_broadcast_threshold(
            self.frame.sparkSession, self.size
        )

    def for_join(self, df: DataFrame | None = None) -> DataFrame:
        """Hint the DataFrame or a subset: broadcast if the whole is small, otherwise sort-merge."""
        df = self.frame if df is None else df
        return broadcast(df) if self.is_small else hint_sort_merge_join(df)

    def in_order(self, df: DataFrame, *cols: str) -> DataFrame:
        """Sort a subset of the DataFrame, avoiding sampling and a shuffle if the whole is small."""
        return (
            df.coalesce(1).sortWithinPartitions(*cols)
            if self.is_small
            else df.sort(*cols)
        )


def materialize_with_stats(df: DataFrame, **aggregates: Column) -> MaterializedFrame:
    """Materialize a DataFrame while collecting its row count, size and the given aggregates."""
    row_bytes = sum(
        (_estimate_size_bytes(column(f.name), f.dataType) for f in df.schema),
        _WORD_BYTES,
    )
    size_aggregates = {"rows": count("*"), "size": F.sum(lit(row_bytes))}
    df, stats = materialize_with_aggregates(df, **size_aggregates, **aggregates)
    return MaterializedFrame(df, stats.pop("rows"), stats.pop("size") or 0, stats)


def materialize_for_shuffle(df: DataFrame, **aggregates: Column) -> MaterializedFrame:
    """Like ``materialize_with_stats``, for data that scales with its input and is usually shuffled.

    It counts as small only if it is also within ``spark.sql.autoBroadcastJoinThreshold``.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return replace(
        materialize_with_stats(df, **aggregates),
        limit=sql_conf.autoBroadcastJoinThreshold(),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and hint a broadcast join if it fits, otherwise a sort-merge join."""
    return materialize_with_stats(df).for_join()


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    aliases = {key: f"_their_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(aliases[key])) for key in on]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_aggregates(key: str, df: DataFrame, *others: DataFrame) -> DataFrame:
    """Left-join DataFrames that were all grouped by ``key``, reusing their shared partitioning."""
    for other in others:
        df = df.join(hint_sort_merge_join(other), key, "left")
    return df


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    count_col: str,
    spread_by: Column,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys to avoid skew in a shuffle join; return both sides and the join keys.

    ``key_counts`` holds the join keys and, in ``count_col``, their row counts in ``df``. If any key
    is hot, ``_salt`` is added to the join keys: the integer ``spread_by`` distributes that key's
    rows across salts, and the matching rows of ``lookup_df`` are replicated once per salt.
    """
    spark = df.sparkSession
    on = key_counts.drop(count_col).columns
    total_rows, max_key_rows = key_counts.agg(
        total(count_col), zeroifnull(F.max(count_col))
    ).first()
    max_salts = _SALTS_PER_TASK * shuffle_partitions(spark)
    rows_per_salt = max(total_rows // max_salts, int(spark.conf.get(*HOT_KEY_ROWS)))
    if max_key_rows <= rows_per_salt:
        return df, lookup_df, on

    # At most ``max_salts`` keys can exceed the threshold, which bounds the broadcast size.
    hot_keys = key_counts.where(col(count_col) > rows_per_salt).distinct()
    hot_keys = broadcast(
        hot_keys.select(*on, ceil(col(count_col) / rows_per_salt).alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(side, hot_keys, on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        add_salt(df, pmod(spread_by, num_salts)),
        add_salt(lookup_df, all_salts),
        [*on, "_salt"],
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame | MaterializedFrame,
    on: Sequence[str],
    count_col: str,
    all_keys: DataFrame | None = None,
    how: str = "inner",
    null_matches: bool = True,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has at most a few rows per key.

    A small lookup table is broadcast. Otherwise both sides are shuffled and hot keys are salted
    using the table's ``count_col``, which holds each key's row count in ``df`` and is dropped from
    the result. If the table is missing keys, ``all_keys`` must provide counts for every key, since
    unmatched rows are shuffled too. ``how`` is ``inner`` or ``left``. If no key is null, disabling
    ``null_matches`` makes the join cheaper.
    """
    spark = df.sparkSession
    join = join_null_safe if null_matches else type(df).join
    materialized = (
        lookup_df
        if isinstance(lookup_df, MaterializedFrame)
        else materialize_with_stats(lookup_df)
    )
    if materialized.is_small:
        return join(df, materialized.for_join().drop(count_col), list(on), how)

    key_counts = (materialized.frame if all_keys is None else all_keys).select(
        *on, count_col
    )
    # Salt by partition id, which can separate identical rows and is stable across task retries.
    df, lookup_df, join_keys = salt_hot_keys(
        df,
        materialized.frame.drop(count_col),
        key_counts,
        count_col,
        spread_by=spark_partition_id(),
    )
    # A hash join avoids sorting the large side, but each lookup partition must fit in memory.
    partition_bytes = materialized.size / shuffle_partitions(spark)
    strategy = (
        "shuffle_hash" if fits_broadcast_threshold(spark, partition_bytes) else "merge"
    )
    return join(df, lookup_df.hint(strategy), join_keys, how).drop("_salt")


def with_group_totals(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never forces a group into one task."""
    return lookup(
        df, df.groupBy(*by).agg(count("*").alias("_rows"), *aggregates), by, "_rows"
    )


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Left-join a lookup table on a single key; null keys never match.

    Keys are counted for salting only if the table is too large to broadcast. ``keys_df`` is an
    optional, cheaper source of the same keys as ``df``.
    """
    key_counts = (
        (df if keys_df is None else keys_df).groupBy(key).agg(count("*").alias("_rows"))
    )
    return lookup(df, lookup_df, [key], "_rows", key_counts, "left", null_matches=False)
