import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    least,
    lit,
    repeat,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from beatmart.operators import checks
from beatmart.operators.columns import literal_frame, union_batches
from beatmart.operators.components import connected_components
from beatmart.operators.joins import lookup, materialize_with_stats
from beatmart.operators.ranking import with_row_number, with_rank_counts
from beatmart.operators.sampling import stratified_sample
from beatmart.operators.smoothing import smooth
from beatmart.storage.raw_table import RawTable
from tests.support import assert_same_rows, sorted_rows


def test_broadcast_requires_measured_size_within_threshold(spark, shuffling_spark):
    assert materialize_with_stats(spark.range(10)).is_small
    assert not materialize_with_stats(shuffling_spark.range(10)).is_small
    assert not materialize_with_stats(
        spark.range(100).select(repeat(lit("x"), 1 << 20).alias("t"))
    ).is_small


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_lookup_spreads_hot_key_across_partitions(shuffling_spark, hot_key):
    session = shuffling_spark.newSession()
    session.conf.set("spark.beatmart.broadcastBytes", "-1")
    session.conf.set("spark.beatmart.hotKeyRows", "10")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id").cast("string"))
    df = session.range(0, 9000, 1, 12).withColumn("key", key)
    lookup_df = df.groupBy("key").agg(
        count("*").alias("weight"), F.min("id").alias("first")
    )

    joined = lookup(df, lookup_df, ["key"], "weight").withColumn(
        "task", spark_partition_id()
    )
    assert_same_rows(
        joined.select("id", "first"), [(n, n if n % 3 else 0) for n in range(9000)]
    )
    hot_rows_per_task = Counter(
        row.task for row in joined.collect() if row.key == hot_key
    )
    assert max(hot_rows_per_task.values()) <= 1500


def test_lookup_salts_hot_key_missing_from_lookup_table(shuffling_spark, capsys):
    df = shuffling_spark.range(100).select(least("id", lit(3)).alias("key"))
    counts = df.groupBy("key").count()
    joined = lookup(df, counts.where("key < 3"), ["key"], "count", all_keys=counts)
    joined.explain()
    assert "_salt" in capsys.readouterr().out
    assert_same_rows(joined, [(0,), (1,), (2,)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).withColumn("group", col("id") % 2)
    numbered = with_row_number(df, "group", [desc("id")], "number")
    assert_same_rows(numbered, [(n, n % 2, 500 - n // 2) for n in range(1000)])


def test_with_rank_counts_returns_number_of_greater_values(either_spark):
    rng = random.Random(1)
    values = [
        rng.choice([0.0, None, -3.5, 1e300, rng.random(), rng.random()])
        for _ in range(400)
    ]
    non_null = [value for value in values if value is not None]
    expected = [
        (
            (None, None, None)
            if value is None
            else (value, sum(v > value for v in non_null), len(non_null))
        )
        for value in values
    ]
    df = literal_frame(either_spark, [(value,) for value in values], "value double")
    assert_same_rows(with_rank_counts(df, "value"), expected)


@pytest.mark.parametrize("edges_per_task", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_pair(spark, edges_per_task):
    chain = random.Random(2).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(201, 300)),
        (400, 401),
        (401, 400),
    ]
    graph = literal_frame(
        spark, [*edges, (500, 500), (600, None)], "one long, other long"
    )
    labels = dict(sorted_rows(connected_components(graph, edges_per_task)))
    components = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert components == {
        frozenset(range(150)),
        frozenset(range(200, 300)),
        frozenset({400, 401}),
    }
    assert all(labels[label] == label for label in labels.values())


def test_smoothing_solves_linear_system(either_spark):
    values = np.append(np.random.default_rng(3).exponential(5, 29), 90_000.0)
    edges = [(n, n + 1) for n in range(1, 29)] + [(5, n) for n in range(10, 20)]
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    adjacency += adjacency.T
    adjacency[0, 0] = 1
    exact = np.linalg.solve(
        2 * np.eye(30) - adjacency / adjacency.sum(1)[:, None], values
    )

    nodes_df = literal_frame(
        either_spark, list(enumerate(values)), "node long, value double"
    )
    edges_df = literal_frame(either_spark, [*edges, (0, 99)], "a long, b long")
    actual = smooth(nodes_df, edges_df).orderBy("node").toPandas()
    assert actual.neighbours[0] == 0
    np.testing.assert_allclose(actual.smoothed, exact, rtol=0, atol=1e-6)


def test_sampling_is_exact_deterministic_and_treats_duplicates_separately(spark):
    df = spark.range(60_001).select(
        "id",
        when(col("id") > 0, "large").alias("stratum"),
        when(col("id") % 3 != 0, col("id")).alias("value"),
    )

    def sample(input_df, seed: int) -> list[tuple]:
        return sorted_rows(
            stratified_sample(input_df, ["stratum"], "id", 100, seed).drop("id")
        )

    sampled_rows = sample(df, seed=1)
    assert Counter(row[2:] for row in sampled_rows) == {(60_000, 600): 600, (1, 1): 1}
    frequencies = Counter(row[1] for row in sampled_rows)
    assert 140 < frequencies.pop(None) < 260 and set(frequencies.values()) == {1}
    assert sample(df.repartition(5), seed=1) == sampled_rows
    assert sample(df, seed=2) != sampled_rows


def test_batches_are_unioned_by_name_and_stored_as_strings(spark, tmp_path):
    first_batch = spark.sql(
        "SELECT 1L AS a, 1L AS b, named_struct('x', NULL, 'y', 2) AS nested"
    )
    second_batch = spark.sql("SELECT 'text' AS B, double('NaN') AS a")
    expected = [("1.0", "1", '{"x":null,"y":2}'), (None, "text", None)]
    union_df = union_batches(first_batch, second_batch)
    table = RawTable(spark, str(tmp_path))
    table.add_columns(
        StructType([StructField(name, StringType()) for name in union_df.columns])
    )
    table.append(union_df)
    assert_same_rows(table.read(), expected)


def test_each_check_type_detects_violations(spark):
    children = [
        ("a", 1),
        ("a", 1),
        ("a", 1),
        ("b", None),
        ("b", None),
        (None, 7),
        ("c", 7),
    ]
    tables = {
        "child": literal_frame(spark, children, "code string, id long"),
        "parent": literal_frame(spark, [(1,), (None,)], "id long"),
    }
    rules = [
        checks.unique("child", "code"),
        checks.unique("child", "code", "id"),
        checks.not_null("child", "code"),
        checks.relationship("child", "id", "parent"),
        checks.unique("parent", "id"),
    ]
    expected = [
        ("child", "code", "unique", 2, False),
        ("child", "code-id", "unique", 1, False),
        ("child", "code", "not_null", 1, False),
        ("child", "id", "relationships", 2, False),
        ("parent", "id", "unique", 0, True),
    ]
    assert_same_rows(checks.build_check_report(tables, rules), expected)
    violations = checks.find_violations(tables, rules).select("bad_value", "row_count")
    assert_same_rows(violations, [("a", 3), ("b", 2), ("a-1", 3), (None, 1), ("7", 2)])
