"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chandlery.analytics import queries as reports
from chandlery.functions.queries import null_safe_arithmetic
from chandlery.operators.candles import filter_settled_from_storage
from chandlery.operators.joins import join_lookup
from chandlery.operators.queries import latest_close
from chandlery.operators.staging import stage_candles, filter_starting_between
from chandlery.plans.views import dislocation_view, fact_view
from chandlery.quality import queries as checks
from chandlery.sources.inputs import Inputs
from chandlery.storage.scratch import materialize
from tests.build import executed_plan, hour
from tests.compare import data_folder


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(90_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
    )


@pytest.mark.parametrize(
    "query",
    [
        dislocation_view,
        reports.candle_returns,
        reports.dislocation_episodes,
        reports.dislocation_summary,
        reports.peg_adjusted_dislocation,
        reports.top_dislocations,
        reports.venue_premium_daily,
        checks.check_sequential_values,
    ],
)
def test_raw_tables_are_scanned_once_and_partially_deduplicated_before_shuffle(
    spark, query
):
    plan = executed_plan(query(spark, data_folder("sf0.001")))
    assert len(re.findall(r"FileScan.*_ohlc\.parquet", plan)) == 3
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query", [checks.check_exclusive_ranges, checks.check_sequential_ids]
)
def test_each_span_level_is_shuffled_once(spark, query):
    plan = executed_plan(query(spark, data_folder("sf0.01")))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange.*_span", plan)) == plan.count("ReusedExchange")


def test_settled_filter_does_not_shuffle_stored_candles(spark, settings):
    fact_df = materialize(fact_view(spark, data_folder("sf0.01")), "fact")
    settings({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    assert "Exchange hashpartitioning" not in executed_plan(
        filter_settled_from_storage(fact_df)
    )


@pytest.mark.parametrize("query", [dislocation_view, null_safe_arithmetic])
def test_codegen_methods_stay_under_jit_size_limit(spark, settings, capsys, query):
    settings({"spark.sql.adaptive.enabled": "false"})
    query(spark, data_folder("sf0.001")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_latest_close_does_not_shuffle_candles(spark):
    plan = executed_plan(latest_close(spark, data_folder("sf0.001")))
    assert "partial_max" in plan and not re.search(r"Exchange.*candle_start", plan)


def test_lookback_and_granularity_filters_are_pushed_down(spark):
    raw_dfs = filter_starting_between(
        Inputs(spark, data_folder("sf0.001")).raw_tables(), hour(0)
    )
    plan = executed_plan(stage_candles(raw_dfs).filter("granularity = '1h'"))
    assert plan.count("GreaterThanOrEqual(open_time,1772928000000)") == 1
    assert plan.count("GreaterThanOrEqual(time,1772928000)") == 2
    assert plan.count("EqualTo(_granularity,1h)") == 3
    assert "vwap" not in plan


@pytest.mark.parametrize(
    "query", [reports.hour_spine_coverage, reports.gap_filled_closes]
)
def test_report_period_filter_is_pushed_down(spark, query):
    plan = executed_plan(query(spark, data_folder("sf0.001")))
    filter_pattern = r"PushedFilters.*GreaterThanOrEqual\(\w+,1772150400\d*\), LessThan\(\w+,1773100800"
    assert len(re.findall(filter_pattern, plan)) == 3


def test_unique_check_shuffles_only_bodies_with_duplicate_hashes(spark):
    plan = executed_plan(checks.check_unique(spark, data_folder("sf0.01")))
    assert re.search(
        r"Exchange hashpartitioning\(body.*\n.*\n.*BroadcastHashJoin.*LeftSemi", plan
    )
