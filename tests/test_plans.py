"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import repeat, when

from beatmart.catalog import all_queries
from beatmart.plans.models import Models
from beatmart.sources.tables import DataFolder
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staging_has_no_shuffle_or_python_udf(spark, tiny_data, plan_of):
    plan = plan_of(all_queries()["stg_stop_search"](spark, tiny_data))
    assert set(steps(plan)) == {"Scan", "ColumnarToRow", "Project"}


def test_searches_are_not_shuffled_when_locations_are_broadcast(
    spark, tiny_data, plan_of
):
    operators = steps(plan_of(Models.from_folder(spark, tiny_data).fact_stop_search()))
    assert "Exchange" not in operators and operators.count("BroadcastHashJoin") == 7


def test_only_oversized_dimension_uses_salted_shuffle_join(spark, tiny_data, plan_of):
    def build_fact(session) -> DataFrame:
        folder = DataFolder(session, tiny_data)
        skewed_key = when(
            F.hash("datetime") % 3 != 0, repeat("datetime", 50)
        ).otherwise("hot")
        raw_df = folder["searches_raw"].withColumn("legislation", skewed_key)
        tables = {"searches_raw": raw_df, "lsoa_raw": folder["lsoa_raw"]}
        return Models(session, tables).fact_stop_search()

    low_threshold_spark = spark.newSession()
    low_threshold_spark.conf.set("spark.beatmart.broadcastBytes", str(1 << 20))
    low_threshold_spark.conf.set("spark.beatmart.hotKeyRows", "10")
    result = build_fact(low_threshold_spark)
    plan = plan_of(result)
    joins = [step for step in steps(plan) if step.endswith("Join")]
    join_keys = re.findall(r"Left keys \[\d\]: \[(.*)\]", plan)
    keys_by_join = {join: [] for join in joins}
    for join, key in zip(joins, join_keys):
        keys_by_join[join].append(re.sub(r"#\d+L?", "", key))
    assert keys_by_join.pop("ShuffledHashJoin") == ["legislation, _salt"]
    assert {"force_name", "ode", "outcome", "search_object", "sde"} < {
        *keys_by_join.popitem()[1]
    }
    assert not keys_by_join
    assert_same_rows(result, build_fact(spark))


def test_location_column_is_pruned_before_shuffle(shuffling_spark, tiny_data, plan_of):
    plan = plan_of(all_queries()["locate_searches"](shuffling_spark, tiny_data))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert any("place_high" in columns for columns in shuffle_inputs)
    assert not any("location" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_force_trend", {"datetime", "force_name"}),
        ("heatmap_tiles", {"location", "outcome"}),
        ("locate_searches", {"datetime", "location", "force_name"}),
        ("batch_volume_anomalies", {"force_name", "batch_month"}),
    ],
)
def test_scan_prunes_unused_columns(spark, tiny_data, plan_of, name, columns):
    plan = plan_of(all_queries()[name](spark, tiny_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_filters_on_raw_columns_are_pushed_down(spark, tiny_data, plan_of):
    plan = plan_of(Models.from_folder(spark, tiny_data).fact_stop_search())
    assert re.search(r"PushedFilters: .*IsNotNull\(officer_defined_ethnicity\)", plan)
