"""Tests for incremental refreshes of the fact table, including recovery from failed runs."""

from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chandlery.operators.candles import candle_fact
from chandlery.operators.staging import stage_candles
from chandlery.plans.audit import audit_fact
from chandlery.plans.fact import backfill_fact, drift, get_fact_table, refresh_fact
from chandlery.plans.per_series import refresh_per_series
from chandlery.sources.feeds import BRAMBLE, VENUES
from chandlery.storage.table import PARTITION_COLUMN, StoredTable, hour_name
from tests.build import copy, get_file_mtimes, hour, pair_map, raw_tables
from tests.compare import assert_rows_equal
from tests.faults import simulate_executor_loss, run_with_write_crash

# The watermark after the first run is hour 25, so the lookback window starts at hour 22 of the previous day.
FIRST_BATCH = [
    copy("cinder", -20, 1),
    copy("cinder", 21, 2),
    copy("cinder", 25, 3, loaded=25.5),
    copy("kestrel", 10, 4),
]
SECOND_BATCH = [
    copy("cinder", -20, 1, loaded=27),
    copy("cinder", 21, 20, loaded=27),
    copy("cinder", 22, 5, loaded=27),
    copy("cinder", 25, 30),
    copy("kestrel", 11, 6, loaded=27),
    copy("bramble", -40, 7, loaded=27),
]
EXPECTED_CLOSES_AFTER_TWO_RUNS = {-20: 1, 10: 4, 21: 2, 22: 5, 25: 30}


@pytest.fixture
def stored(spark, folder):
    table = get_fact_table(spark, folder)
    run(table, FIRST_BATCH)
    return table


def run(table, records, per_series=False, **options):
    refresh = refresh_per_series if per_series else refresh_fact
    refresh(table, raw_tables(table.spark, records), pair_map(table.spark), **options)


def assert_closes(table, expected):
    closes_df = table.read().select("candle_start", "close")
    assert_rows_equal(
        closes_df, [(hour(start), close) for start, close in expected.items()]
    )


def test_incremental_refresh_only_updates_lookback_window(spark, stored):
    old_partition_mtimes = {
        file: mtime
        for start in (-20, 10, 21)
        for file, mtime in get_file_mtimes(
            f"{stored.path}/{PARTITION_COLUMN}={hour_name(hour(start))}"
        ).items()
    }
    for _ in range(2):
        run(stored, FIRST_BATCH + SECOND_BATCH)
        assert_closes(stored, EXPECTED_CLOSES_AFTER_TWO_RUNS)
    assert (
        len(old_partition_mtimes) == 3
        and old_partition_mtimes.items() < get_file_mtimes(stored.path).items()
    )

    current_df = candle_fact(
        stage_candles(raw_tables(spark, FIRST_BATCH + SECOND_BATCH)), pair_map(spark)
    )
    assert_rows_equal(
        drift(stored.read(), current_df).select(
            "drift", "stored_close", "current_close"
        ),
        [
            ("stale_provenance", 1, 1),
            ("stale_values", 2, 20),
            ("missing", None, 6),
            ("missing", None, 7),
        ],
    )
    run(stored, FIRST_BATCH + SECOND_BATCH, full_refresh=True)
    assert_rows_equal(stored.read(), current_df)


def test_longer_lookback_updates_older_candles(stored):
    run(stored, FIRST_BATCH + SECOND_BATCH, lookback_hours=4)
    assert_closes(stored, EXPECTED_CLOSES_AFTER_TWO_RUNS | {21: 20})


def test_per_series_watermarks_load_lagging_and_new_series(stored):
    run(stored, FIRST_BATCH + SECOND_BATCH, per_series=True)
    assert_closes(stored, EXPECTED_CLOSES_AFTER_TWO_RUNS | {11: 6, -40: 7})
    mtimes = get_file_mtimes(stored.path)
    run(stored, FIRST_BATCH + SECOND_BATCH, per_series=True)
    assert get_file_mtimes(stored.path) == mtimes


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    schedule=st.lists(
        st.sets(
            st.tuples(st.sampled_from(VENUES), st.integers(18, 30)),
            min_size=3,
            max_size=8,
        ),
        min_size=3,
        max_size=3,
    ),
    lookback=st.integers(0, 6),
    per_series=st.booleans(),
)
def test_refresh_matches_reference_for_any_load_schedule(
    spark, tmp_path_factory, schedule, lookback, per_series
):
    table = get_fact_table(spark, str(tmp_path_factory.mktemp("fact")))
    records, latest_closes, expected = [], {}, {}
    for batch_id, candles in enumerate(schedule):
        new_records = [
            copy(venue, start, batch_id, loaded=99 + batch_id)
            for venue, start in candles
        ]
        records += new_records
        options = {"arrived": raw_tables(spark, new_records)} if per_series else {}
        run(table, records, per_series, lookback_hours=lookback, **options)

        latest_closes |= dict.fromkeys(candles, batch_id)
        watermarks = {
            venue: max(
                (
                    start
                    for row_venue, start in expected
                    if row_venue == venue or not per_series
                ),
                default=0,
            )
            for venue in VENUES
        }
        expected |= {
            key: close
            for key, close in latest_closes.items()
            if key[1] >= watermarks[key[0]] - lookback
        }
    assert_rows_equal(
        table.read().select("venue", "candle_start", "close"),
        [(venue, hour(start), close) for (venue, start), close in expected.items()],
    )


@pytest.mark.parametrize("write", [0, 1])
def test_failed_refresh_does_not_advance_watermark(stored, write):
    records = [*FIRST_BATCH, *SECOND_BATCH, copy("cinder", 60, 8)]
    assert run_with_write_crash(write, lambda: run(stored, records))
    run(stored, records)
    assert_closes(stored, EXPECTED_CLOSES_AFTER_TWO_RUNS | {60: 8})


def test_refresh_recovers_from_executor_loss(spark, stored):
    with simulate_executor_loss(spark):
        run(stored, FIRST_BATCH + SECOND_BATCH)
    assert_closes(stored, EXPECTED_CLOSES_AFTER_TWO_RUNS)


def test_refresh_of_empty_fact_table_loads_all_rows(spark, folder):
    table = get_fact_table(spark, folder)
    run(table, [])
    assert_closes(table, {})
    run(table, FIRST_BATCH)
    assert_closes(table, {-20: 1, 10: 4, 21: 2, 25: 3})


def test_backfill_overwrites_only_its_range_even_after_crash(spark, stored):
    def backfill(records, start, end):
        backfill_fact(
            stored, raw_tables(spark, records), pair_map(spark), hour(start), hour(end)
        )

    assert run_with_write_crash(1, lambda: backfill(FIRST_BATCH + SECOND_BATCH, 11, 22))
    backfill(FIRST_BATCH + SECOND_BATCH, 11, 22)
    assert_closes(stored, {-20: 1, 10: 4, 11: 6, 21: 20, 25: 3})
    backfill([], 21, 48)
    assert_closes(stored, {-20: 1, 10: 4, 11: 6})
    run(stored, FIRST_BATCH)
    assert_closes(stored, {-20: 1, 10: 4, 11: 6, 21: 2, 25: 3})
    with pytest.raises(ValueError, match="empty"):
        backfill([], 5, 5)


def freezing(table, batch, key):
    table.replace(table.read().unionByName(batch.join(table.read(), list(key), "anti")))


def doubling(table, batch, key):
    table.replace(table.read().unionByName(batch))


@pytest.mark.parametrize(
    ("upsert", "passed"),
    [
        (StoredTable.upsert, [True] * 3),
        (freezing, [True, False, False]),
        (doubling, [False] * 3),
    ],
)
def test_audit_detects_upsert_that_skips_updates_or_duplicates_rows(
    spark, upsert, passed
):
    raw = raw_tables(
        spark, [*FIRST_BATCH, copy("bramble", 24, None), copy("bramble", 23, 1)]
    )
    with patch.object(StoredTable, "upsert", upsert):
        findings_df = audit_fact(raw, pair_map(spark), BRAMBLE).select(
            "property", "passed"
        )
    assert_rows_equal(
        findings_df, zip(["idempotent", "restated", "equals_full_refresh"], passed)
    )
