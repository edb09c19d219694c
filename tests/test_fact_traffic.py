"""Tests for the read and shuffle volume of full refreshes and audits. All candles are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from chandlery.operators.candles import candle_fact
from chandlery.operators.staging import stage_candles
from chandlery.plans.audit import AuditedFact, audit_fact, compare_facts
from chandlery.plans.fact import get_fact_table, refresh_fact
from chandlery.session import small_splits
from chandlery.sources.feeds import CINDER
from tests.build import candle, fact, get_file_mtimes, pair_map
from tests.compare import assert_rows_equal
from tests.traffic import NAMES, minute_candles, traffic


@pytest.mark.parametrize("repeats", [1, 50_000])
def test_full_refresh_shuffles_each_candle_once_despite_duplicates(
    spark, folder, repeats
):
    df = minute_candles(spark)
    table = get_fact_table(spark, folder)
    first_row_literals = [
        lit(str(value)).cast(dtype) for value, (_, dtype) in zip(df.first(), df.dtypes)
    ]
    raw = {CINDER: df.union(spark.range(repeats).select(first_row_literals))}
    pair_map_df = pair_map(spark, NAMES)
    with traffic(spark) as metrics:
        refresh_fact(table, raw, pair_map_df)
    assert 12_000 <= metrics.shuffled_rows < 13_000
    assert_rows_equal(table.read(), candle_fact(stage_candles(raw), pair_map_df))


def test_refresh_without_broadcast_join_writes_same_rows_in_few_files(
    spark, folder, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    raw = {CINDER: minute_candles(spark)}
    table = get_fact_table(spark, folder)
    with patch("chandlery.operators.candles.BROADCAST_MAP_BYTES", 0):
        refresh_fact(table, raw, pair_map(spark, NAMES))
    assert len(get_file_mtimes(table.path)) < 20
    assert_rows_equal(
        table.read(), candle_fact(stage_candles(raw), pair_map(spark, NAMES))
    )


def test_row_level_comparison_skips_matching_hours(spark):
    def make_keyed_candle(start, close, **overrides):
        return candle("cinder", start, close, ohlc_key=str(start), **overrides)

    shared = [make_keyed_candle(i / 1000, i) for i in range(2000)]
    left = [
        make_keyed_candle(5, 1),
        make_keyed_candle(6, 1),
        make_keyed_candle(6, 1),
        make_keyed_candle(7, 1, candle_start=None),
    ]
    right = [
        make_keyed_candle(5, None, volume=1),
        make_keyed_candle(6, 1),
        make_keyed_candle(8, 1),
    ]
    with traffic(spark) as metrics:
        comparison_df = compare_facts(
            "x", fact(spark, shared + left), fact(spark, shared + right)
        )
        assert_rows_equal(comparison_df, [("x", 2004, 2003, 2, 2, 1, False)])
    assert metrics.shuffled_rows < 2500


def test_audit_checksums_each_fact_table_state_once(spark, folder):
    minute_candles(spark).write.parquet(f"{folder}/raw")
    raw = {CINDER: spark.read.parquet(f"{folder}/raw")}
    with traffic(spark) as metrics:
        findings_df = audit_fact(raw, pair_map(spark, NAMES), CINDER, lookback_hours=0)
    assert_rows_equal(
        findings_df.select("left_only", "passed"), [(0, True), (20, True), (0, True)]
    )
    # Eleven scans populate the tables, four compute checksums and two check for duplicate keys.
    assert metrics.rows_read < 12_000 * 18


@pytest.mark.parametrize("undated", [0, 1])
def test_stored_table_comparison_matches_dataframe_comparison(spark, folder, undated):
    duplicates = [candle("cinder", 6, 1, ohlc_key="k"), candle("cinder", 7, None)] * 2
    null_start_rows = [candle("cinder", 0, 1, candle_start=None)] * undated
    left, right = (get_fact_table(spark, folder, name) for name in ("left", "right"))
    left.replace(fact(spark, [*duplicates, *null_start_rows, candle("cinder", 8, 1)]))
    right.replace(fact(spark, [*duplicates[1:], candle("cinder", 9, 1)]))
    audited_left = AuditedFact(left)
    expected = [("x", 5 + undated, 4, 1 + undated, 1, 1, False)]
    assert_rows_equal(compare_facts("x", audited_left, AuditedFact(right)), expected)
    assert_rows_equal(compare_facts("x", left.read(), right.read()), expected)
    right.replace(fact(spark, []))
    expected = [("x", 5 + undated, 0, 3 + undated, 0, 1, False)]
    assert_rows_equal(compare_facts("x", audited_left, AuditedFact(right)), expected)


@pytest.mark.parametrize(("given", "used"), [("1GB", str(2**25)), ("4m", "4m")])
def test_small_splits_restores_config_after_last_overlapping_context_exits(
    spark, settings, given, used
):
    config_key = "spark.sql.files.maxPartitionBytes"
    settings({config_key: given})
    first_context = small_splits(spark)
    first_context.__enter__()
    with small_splits(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == used
    assert spark.conf.get(config_key) == given
