"""Tests for the read and shuffle volume of a build and its published views. All candles are synthetic."""

from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chandlery.operators.staging import (
    get_rejected_rows,
    stage_candles,
    build_staging_sql,
)
from chandlery.plans.build import build_warehouse
from chandlery.plans.warehouse import Warehouse
from chandlery.quality.declared import declared_checks
from chandlery.quality.suite import run_suite
from chandlery.sources.feeds import CINDER
from chandlery.storage.table import table_path
from tests.build import copy, hour, append_raw_rows, pair_map
from tests.compare import assert_rows_equal
from tests.traffic import NAMES, minute_candles, traffic


def test_staging_view_count_does_not_shuffle_ohlcv_columns(spark):
    minute_candles(spark).createOrReplaceTempView("minute_candles")
    view_df = spark.sql(build_staging_sql(CINDER, "TABLE minute_candles"))
    with traffic(spark) as metrics:
        assert_rows_equal(
            view_df.agg(count("*"), F.max("_loaded_at")), [(12_000, hour(10))]
        )
    spark.catalog.dropTempView("minute_candles")
    assert metrics.shuffled_bytes < 12_000 * 30


def test_build_shuffles_candles_only_for_staging_and_comparison(spark, folder):
    warehouse = Warehouse(spark, folder, feeds=[CINDER])
    minute_candles(spark).write.parquet(table_path(warehouse.raw_folder, CINDER.table))
    with patch("chandlery.plans.build.declared_checks", return_value=[]), traffic(
        spark
    ) as metrics:
        build_warehouse(warehouse, pair_map(spark, NAMES))
    assert warehouse.fact.read().count() == 12_000
    assert metrics.shuffled_rows < 12_000 * 2.5


def test_build_does_not_rescan_staged_candles_per_venue(spark, folder):
    warehouse = Warehouse(spark, folder)
    minute_candles(spark).write.parquet(table_path(warehouse.raw_folder, CINDER.table))
    other_venue_records = [
        copy(venue, n / 2, 1) for venue in ("bramble", "kestrel") for n in range(20)
    ]
    append_raw_rows(spark, warehouse.raw_folder, other_venue_records)
    with traffic(spark) as metrics:
        build_warehouse(warehouse, pair_map(spark, NAMES))
    # Three scans of the raw rows, eight of the staged rows and five of the fact table.
    assert metrics.rows_read < 12_000 * 17


def test_build_reports_check_results_and_stats_per_venue(spark, folder):
    warehouse = Warehouse(spark, folder)
    records = [
        copy("bramble", 0, None),
        copy("bramble", 1, 1),
        copy("kestrel", 2, 5, high=1),
    ]
    append_raw_rows(
        spark, warehouse.raw_folder, [*records, copy("kestrel", 3, 1, symbol=None)]
    )
    raw = warehouse.raw_tables()
    # Duplicate every candle deliberately, since staging never produces duplicate keys.
    duplicated_df = stage_candles(raw).union(stage_candles(raw)).localCheckpoint()
    rejected_df = get_rejected_rows(raw)
    with patch(
        "chandlery.plans.build.stage_with_rejects",
        return_value=(duplicated_df, rejected_df),
    ):
        build = build_warehouse(warehouse, pair_map(spark), hold_back=True)
    staging_views = {
        f"stage_{feed.venue}": duplicated_df.filter(col("venue") == feed.venue)
        for feed in raw
    }
    expected = run_suite(
        [check for check in declared_checks() if check.relation in staging_views],
        staging_views,
    )
    assert [
        result for result in build.checks if result.check.relation in staging_views
    ] == expected
    assert [
        result.failures for result in expected if result.check.name == "unique"
    ] == [2, 0, 1]
    assert "candle_fact" in build.held_back
    assert_rows_equal(
        build.relations.filter("layer = 'staging' AND kind = 'view'").drop(
            "layer", "kind"
        ),
        [
            ("stage_bramble", 4, hour(1)),
            ("stage_cinder", 0, None),
            ("stage_kestrel", 2, hour(2)),
        ],
    )
