"""Tests for pair map updates, catalog layers and reject reports on a small synthetic warehouse."""

import pytest

from chandlery.functions.time import EPOCH
from chandlery.operators.candles import candle_fact, filter_settled
from chandlery.operators.dislocation import dislocation
from chandlery.operators.staging import (
    get_rejected_rows,
    stage_candles,
    stage_with_rejects,
)
from chandlery.plans.build import build_warehouse
from chandlery.plans.layers import describe_layers, publish_layers
from chandlery.plans.map_edit import InvalidMapError, apply_pair_map
from chandlery.plans.warehouse import Warehouse
from chandlery.schema import PAIR_MAP_SCHEMA
from chandlery.sources.discovery import find_catalog_tables
from chandlery.sources.feeds import CINDER, FEEDS, KESTREL, VENUES
from chandlery.sources.inputs import Inputs
from chandlery.sources.loader import load_payloads
from chandlery.storage.catalog import register_table
from tests.build import (
    copy,
    get_file_mtimes,
    hour,
    append_raw_rows,
    pair_map,
    payloads,
    table,
)
from tests.compare import assert_rows_equal, data_folder
from tests.faults import run_with_write_crash
from tests.traffic import NAMES, minute_candles, traffic

SYMBOLS = {"AB": (0, 1), "CD": (0, 1), "EF": (5, 6), "GH": (8, 9)}


@pytest.fixture
def warehouse(spark, folder):
    wh = Warehouse(spark, f"{folder}/a house")
    symbol_starts = [
        (symbol, start) for symbol, starts in SYMBOLS.items() for start in starts
    ]
    records = [
        copy(venue, start, 1, symbol=symbol)
        for venue in VENUES
        for symbol, start in symbol_starts
    ]
    append_raw_rows(spark, wh.raw_folder, records)
    wh.publish_fact(wh.publish_pair_map(pair_map(spark, ["AB", "CD", "GH"])))
    wh.publish_dislocation()
    return wh


@pytest.mark.parametrize("stop", [None, 1, 5, 6])
def test_pair_map_update_matches_full_rebuild(spark, warehouse, stop):
    remapped_df = table(
        spark, PAIR_MAP_SCHEMA, [("cinder", "CD", "AB-USD", None, "USD")]
    )
    new_map_df = pair_map(spark, ["AB", "EF", "GH"]).union(remapped_df)
    mtimes_before = get_file_mtimes(
        f"{warehouse.fact.path}/partition_name=2026-03-08_08"
    )
    if stop is None:
        changes_df = apply_pair_map(warehouse, new_map_df)
        assert_rows_equal(
            changes_df.select(
                "asset_pair", "change", "old_venue_count", "new_venue_count"
            ),
            [
                ("AB-USD", "restated", 3, 4),
                ("CD-USD", "removed", 3, None),
                ("EF-USD", "added", None, 3),
            ],
        )
    else:
        assert run_with_write_crash(stop, lambda: apply_pair_map(warehouse, new_map_df))
    apply_pair_map(warehouse, new_map_df)
    rebuilt_df = candle_fact(stage_candles(warehouse.raw_tables()), new_map_df)
    assert_rows_equal(warehouse.fact.read(), rebuilt_df)
    assert_rows_equal(
        warehouse.dislocation.read(), dislocation(filter_settled(rebuilt_df))
    )
    assert_rows_equal(warehouse.pair_map.read(), new_map_df)
    assert (
        mtimes_before
        and mtimes_before.items() < get_file_mtimes(warehouse.fact.path).items()
    )


def test_pair_map_update_shuffles_only_affected_symbols(spark, folder):
    wh = Warehouse(spark, folder)
    new_map_df = pair_map(spark, NAMES[1:])
    minute_candles(spark).write.parquet(f"{wh.raw_folder}/{CINDER.table}.parquet")
    wh.publish_fact(wh.publish_pair_map(pair_map(spark, NAMES[:-1])))
    wh.publish_dislocation()
    with traffic(spark) as metrics:
        apply_pair_map(wh, new_map_df)
    assert metrics.shuffled_rows < 4000
    assert_rows_equal(
        wh.fact.read(), candle_fact(stage_candles(wh.raw_tables()), new_map_df)
    )


def test_pair_map_update_scans_for_affected_candles_once(spark, folder):
    wh = Warehouse(spark, folder)
    minute_candles(spark).write.parquet(f"{wh.raw_folder}/{CINDER.table}.parquet")
    wh.publish_fact(wh.publish_pair_map(pair_map(spark, NAMES[:-1])))
    wh.publish_dislocation()
    with traffic(spark) as metrics:
        apply_pair_map(wh, pair_map(spark, NAMES[1:]))
    # One raw scan plus five fact scans: one to select rows, two to update it and two for spreads.
    assert metrics.rows_read < 12_000 * 7


def test_pair_map_update_handles_null_symbols_and_duplicates(spark, folder):
    wh = Warehouse(spark, folder)
    new_map_df = pair_map(spark, ["AB", "EF"])
    records = [copy("kestrel", 0, 1, symbol=symbol) for symbol in ("AB", "EF", None)]
    records += [copy("kestrel", 0, None, 2, "EF"), copy("kestrel", 0, "n/a", 3, "EF")]
    append_raw_rows(spark, wh.raw_folder, records * 2)
    incomplete_map_df = table(
        spark, PAIR_MAP_SCHEMA, [{"venue": "kestrel", "venue_symbol": "AB"}, {}]
    )
    wh.publish_fact(wh.publish_pair_map(pair_map(spark).union(incomplete_map_df)))
    wh.publish_dislocation()
    assert apply_pair_map(wh, new_map_df).isEmpty()
    assert_rows_equal(
        wh.fact.read(), candle_fact(stage_candles(wh.raw_tables()), new_map_df)
    )
    assert apply_pair_map(wh, pair_map(spark, [])).isEmpty()
    assert wh.fact.read().isEmpty()


def test_invalid_pair_map_leaves_warehouse_unchanged(spark, warehouse):
    mtimes_before = get_file_mtimes(warehouse.root)
    with pytest.raises(InvalidMapError, match="unique"):
        apply_pair_map(warehouse, pair_map(spark, ["AB", "AB"]))
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_per_series_watermarks_skip_processed_raw_files(spark, warehouse):
    pair_map_df = pair_map(spark, SYMBOLS)
    warehouse.publish_fact(warehouse.pair_map.read(), per_series=True)
    assert warehouse.publish_fact(pair_map_df, per_series=True).count() == 24
    for file in get_file_mtimes(warehouse.raw_folder):
        file.write_bytes(b"spoiled on purpose: reading this would fail")
    assert warehouse.publish_fact(pair_map_df, per_series=True).count() == 24
    append_raw_rows(
        spark, warehouse.raw_folder, [copy("kestrel", 2, 1), copy("kestrel", 3, "n/a")]
    )
    assert warehouse.publish_fact(pair_map_df, per_series=True).count() == 25
    assert_rows_equal(
        warehouse.rejects(KESTREL).table.read().select("bad_text"), [("n/a",)]
    )


def test_single_scan_returns_staged_and_rejected_rows(spark):
    raw_dfs = Inputs(spark, data_folder("sf0.01")).raw_tables()
    raw_dfs = {feed: df.union(df) for feed, df in raw_dfs.items()}
    staged_df, rejected_df = stage_with_rejects(raw_dfs)
    assert_rows_equal(staged_df, stage_candles(raw_dfs))
    assert_rows_equal(rejected_df, get_rejected_rows(raw_dfs))


def test_two_warehouses_share_a_catalog(spark, warehouse, folder):
    sample_warehouse = Warehouse(spark, f"{folder}/given", [data_folder("sf0.01")])
    for wh, prefix in ((warehouse, "small_"), (sample_warehouse, "given_")):
        build_warehouse(wh, pair_map(spark))
        publish_layers(wh, prefix)
    publish_layers(warehouse, "small_")
    for feed in FEEDS:
        staged_df = stage_candles({feed: sample_warehouse.raw_table(feed)})
        view_df = spark.table(f"given_staging.stage_{feed.venue}")
        assert view_df.dtypes == staged_df.dtypes
        assert_rows_equal(view_df, staged_df)
    assert len(find_catalog_tables(spark, "small%", "%")) == 11

    def get_row_counts():
        return {
            row.table_name: row.row_count
            for row in describe_layers(spark, "small_").collect()
        }

    counts_before = get_row_counts()
    body = f"[[{int((hour(10) - EPOCH).total_seconds())},1,1,1,1,1]]"
    load_payloads(
        payloads(spark, [{"venue": "cinder", "body": body}]), warehouse.raw_folder
    )
    warehouse.publish_fact(pair_map(spark))
    updated_tables = {
        name
        for name, count in get_row_counts().items()
        if count == counts_before[name] + 1
    }
    assert updated_tables == {
        "cinder_ohlc",
        "stage_cinder",
        "unify_venue_candles",
        "candle_fact",
    }


def test_managed_table_is_not_replaced(spark, folder):
    spark.range(2).write.saveAsTable("precious")
    with pytest.raises(FileExistsError):
        register_table(spark, "precious", folder, "id long")
    assert spark.table("precious").count() == 2
