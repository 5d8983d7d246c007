"""Scalability tests covering physical query plans and recovery from executor loss."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.operators.events import with_envelope
from grandstand.operators.offsets import unread_messages
from grandstand.plans.scans import number_rows
from grandstand.queries import catalog
from grandstand.sources import tables as stored
from tests.rows import MIDNIGHT, datetime_at, collect_multiset, make_table_df


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings("spark.sql.maxMetadataStringLength", "1000")


def test_window_count_prunes_columns_and_shuffles_only_partial_counts(
    spark, small_tables
):
    plan = get_executed_plan(catalog()["window_count"](spark, small_tables))
    assert "ReadSchema: struct<emoji_type:string,client_time:string>" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )
    assert "Python" not in plan


def test_envelope_is_parsed_once_and_other_filters_are_pushed_down(spark, small_tables):
    parsed = with_envelope(
        stored.read_table(spark, small_tables, "event_log"), with_user=False
    )
    plan = get_executed_plan(
        parsed.filter((F.size("envelope") > 1) & (F.col("appended_at") < MIDNIGHT))
    )
    assert plan.count("from_json") == 1 and re.search(
        r"PushedFilters: \[.*LessThan\(appended_at", plan
    )


def test_min_committed_offset_filter_is_pushed_down(spark, small_tables):
    commits = make_table_df(
        spark,
        "offset_commits",
        [
            ("a", 0, 70, datetime_at(0)),
            ("b", 0, 50, datetime_at(0)),
            ("b", 1, 60, datetime_at(0)),
        ],
    )
    plan = get_executed_plan(
        unread_messages(stored.read_table(spark, small_tables, "count_log"), commits)
    )
    assert (
        "PushedFilters: [Or(Not(EqualTo(log_partition,0)),GreaterThanOrEqual(log_offset,50))]"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["client_clock_skew", "cooldown_throttle", "peak_user_rates"]
)
def test_per_user_queries_shuffle_once_without_hot_keys(spark, small_tables, name):
    assert (
        get_executed_plan(catalog()[name](spark, small_tables)).count("Exchange") == 1
    )


@pytest.mark.parametrize("name", ["top_fans_per_emoji", "display_sample"])
def test_top_n_queries_use_partial_window_group_limit(spark, small_tables, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(catalog()[name](spark, small_tables)),
    )


@pytest.mark.usefixtures("scattered")
def test_row_numbers_are_stable_after_losing_shuffle_files_and_cached_blocks(spark):
    numbered = number_rows(
        spark.range(500, numPartitions=4).withColumn("draw", F.rand()),
        ["draw"],
        "number",
    )
    expected = collect_multiset(numbered)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert collect_multiset(numbered) == expected
