"""Tests for sparse updates to a stored table. All rows are synthetic."""

from unittest.mock import patch

from pyspark.sql.functions import col

from chandlery.operators.candles import candle_fact
from chandlery.operators.staging import stage_candles
from chandlery.plans.fact import get_fact_table
from chandlery.plans.per_series import refresh_per_series
from chandlery.sources.feeds import CINDER
from chandlery.storage.table import StoredTable
from tests.build import copy, get_file_mtimes, pair_map, raw_tables
from tests.compare import assert_rows_equal
from tests.traffic import NAMES, minute_candles, traffic


def test_new_symbol_backfill_does_not_shuffle_stored_candles(spark, folder):
    table = get_fact_table(spark, folder)
    pair_map_df = pair_map(spark, [*NAMES, "AB"])
    refresh_per_series(table, {CINDER: minute_candles(spark)}, pair_map_df)
    correction = copy("cinder", 9, 7, loaded=11, symbol="S0", granularity="1m")
    new_batch = raw_tables(
        spark, [correction, *(copy("cinder", start, 1) for start in range(10))]
    )
    raw_by_feed = {CINDER: minute_candles(spark).union(new_batch[CINDER])}
    with traffic(spark) as metrics:
        refresh_per_series(table, raw_by_feed, pair_map_df, arrived=new_batch)
    assert metrics.shuffled_rows < 1000
    assert_rows_equal(
        table.read(), candle_fact(stage_candles(raw_by_feed), pair_map_df)
    )


def test_amend_deletes_only_given_keys_when_filter_is_saturated(spark, folder):
    table = StoredTable(spark, folder, "numbers", "id bigint", col("id") % 2)
    table.replace(spark.range(500))
    with patch("chandlery.operators.joins._FILTER_WORDS", 1):
        table.amend(spark.range(40), spark.range(500, 510), None)
    assert_rows_equal(table.read(), spark.range(40, 510))


def test_amend_compacts_fragmented_partitions(spark, folder):
    table = StoredTable(spark, folder, "numbers", "id bigint", col("id") % 2)
    table.replace(spark.range(500, numPartitions=12), clustered=True)
    assert len(get_file_mtimes(table.path)) == 24
    table.amend(spark.range(1), spark.range(0), None)
    assert len(get_file_mtimes(table.path)) == 2
    assert_rows_equal(table.read(), spark.range(1, 500))
