"""Test staging, settled-candle filtering and dislocation against small, hand-computed examples."""

from decimal import Decimal

from chandlery.operators.candles import (
    candle_fact,
    get_latest_closes,
    get_latest_candles,
    filter_settled,
)
from chandlery.operators.dislocation import dislocation
from chandlery.operators.staging import (
    normalize_valid_rows,
    get_rejected_rows,
    stage_candles,
    filter_starting_between,
)
from tests.build import candle, copy, fact, hour, pair_map, raw_tables
from tests.compare import assert_rows_equal


def test_staging_deduplicates_to_latest_valid_load(spark):
    raw_rows = [
        copy("bramble", 1, 5, loaded=1.5),
        copy("bramble", 1, 4, loaded=2),
        copy("bramble", 1, "n/a", loaded=3),
        copy("cinder", 1, 9, _batch_id="a"),
        copy("cinder", 1, None, _batch_id="b"),
        *[copy("kestrel", 1, close) for close in (9, 10, 10, None)],
    ]
    staged = stage_candles(raw_tables(spark, raw_rows)).select(
        "venue", "candle_start", "close"
    )
    expected = [
        ("bramble", hour(1), 4),
        ("cinder", hour(1), None),
        ("kestrel", hour(1), 10),
    ]
    assert_rows_equal(staged, expected)


def test_every_raw_row_is_either_valid_or_rejected(spark):
    raw_rows = [
        copy("bramble", 0, 1, open_time=253402300799999),
        copy("cinder", 0, 1, time=0),
        copy("bramble", 0, "NaN", open_time=None),
        copy("bramble", 0, 1, open_time=-1),
        copy("cinder", 0, 1, time=253402300800),
        copy("kestrel", 0, 1, time=2**63 - 1),
        copy("kestrel", 0, 1, low="1,5", volume=""),
        copy("kestrel", 0, 1, symbol=None),
    ]
    raw = raw_tables(spark, raw_rows)
    assert normalize_valid_rows(raw).count() == 2
    expected = [*[("epoch", None)] * 4, ("low", "1,5"), ("series", None)]
    assert_rows_equal(get_rejected_rows(raw).select("bad_field", "bad_text"), expected)


def test_start_time_filter_is_exact_for_each_epoch_unit(spark):
    raw_rows = [
        copy(venue, start, 1) for venue in ("bramble", "cinder") for start in (1, 2, 3)
    ]
    half_second = 0.5 / 3600
    filtered = filter_starting_between(
        raw_tables(spark, raw_rows), hour(1 + half_second), hour(3)
    )
    assert_rows_equal(
        normalize_valid_rows(filtered).select("candle_start"), [(hour(2),)] * 2
    )


def test_dislocation_excludes_unsettled_and_unmapped_candles(spark):
    closes = {"bramble": [100, 102, 103], "cinder": [101, 98, 99], "kestrel": [99, 150]}
    raw_rows = [
        copy(venue, start, close)
        for venue in closes
        for start, close in enumerate(closes[venue])
    ]
    raw_rows += [copy("kestrel", start, 1, symbol="ab") for start in range(3)]
    candles = candle_fact(stage_candles(raw_tables(spark, raw_rows)), pair_map(spark))
    assert_rows_equal(
        dislocation(filter_settled(candles)),
        [
            ("AB-USD", "1h", hour(0), 3, 99, 101, 100.0, 2, 200.0, 3),
            ("AB-USD", "1h", hour(1), 2, 98, 102, 100.0, 4, 400.0, 2),
        ],
    )


def test_dislocation_handles_null_negative_and_extreme_closes(spark):
    huge, tiny = Decimal(9 * 10**19), Decimal("1e-18")
    closes = [(None, None), (None, 5), (-1, 1), (1, 1 + tiny), (huge, -huge)]
    candles = [
        candle(venue, start, close, volume=huge)
        for start, venue_closes in enumerate(closes)
        for venue, close in zip(("bramble", "cinder"), venue_closes)
    ]
    assert_rows_equal(
        dislocation(fact(spark, candles)).drop(
            "asset_pair", "granularity", "candle_start"
        ),
        [
            (2, None, None, None, None, None, None),
            (2, 5, 5, 5.0, 0, 0.0, None),
            (2, -1, 1, 0.0, 2, None, None),
            (2, 1, 1 + tiny, 1.0, tiny, 1e-14, None),
            (2, -huge, huge, 0.0, None, None, None),
        ],
    )


def test_latest_closes_use_latest_candle_even_if_close_is_null(spark):
    raw_rows = [
        copy("cinder", 1, 7, loaded=9),
        copy("cinder", 2, 8),
        copy("cinder", 2, None, 4),
    ]
    actual = get_latest_closes(
        get_latest_candles(normalize_valid_rows(raw_tables(spark, raw_rows))),
        pair_map(spark),
    )
    assert_rows_equal(
        actual, [("cinder", "AB", "1h", "AB-USD", hour(2), None, hour(4))]
    )
