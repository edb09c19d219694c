"""Test analytics reports on edge-case candles against hand-computed or brute-force results."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product
from operator import itemgetter
from statistics import fmean

import pytest

from chandlery.analytics import loads, prices, series, spreads
from chandlery.analytics import suggestions as suggesting
from chandlery.analytics.lineage import build_pair_lineages
from chandlery.analytics.suggestions import suggest_pairs
from chandlery.operators.staging import normalize_valid_rows
from chandlery.schema import (
    AMOUNT_COLUMNS,
    DISLOCATION_SCHEMA,
    PAIR_MAP_SNAPSHOT_SCHEMA,
    PAIR_COLUMNS,
)
from chandlery.sources.feeds import VENUES
from tests.build import candle, copy, fact, hour, pair_map, raw_tables, table
from tests.compare import assert_rows_equal


def test_revisions_and_finality_compare_numbers_not_text(spark):
    closes = {0.5: "1.0", 2: "2", 3: "1", 9: "2.00"}
    raw_rows = [
        copy("bramble", 0, close, load_hour) for load_hour, close in closes.items()
    ]
    raw_rows += [
        copy("bramble", 1, "5", loaded=3 + 1 / 3.6e9),
        copy("bramble", 1, "5.0", loaded=9),
    ]
    normalized = normalize_valid_rows(raw_tables(spark, raw_rows))
    revised = loads.find_revised_candles(normalized).drop(
        "venue", "venue_symbol", "granularity"
    )
    assert_rows_equal(revised, [(hour(0), 4, 2, hour(0.5), 1, hour(9), 2)])
    coverage = loads.compute_lookback_coverage(normalized, 3).drop("venue")
    assert_rows_equal(coverage, [(1, 2, 0, 0.0), (2, 2, 1, 0.5), (3, 2, 2, 1.0)])


def test_gaps_are_forward_filled_from_last_hour_aligned_close(spark):
    closes = {-1: 9, 1: 1, 2: None, 2.5: 9, 4: 2, 6: 9}
    candles = fact(
        spark, [candle("cinder", start, close) for start, close in closes.items()]
    )
    filled = series.fill_gaps(candles, hour(0), hour(6)).select(
        "date_hour", "close", "is_filled"
    )
    expected = [(1, 1, False), (2, 1, True), (3, 1, True), (4, 2, False)]
    assert_rows_equal(filled, [(hour(start), *rest) for start, *rest in expected])


def test_daily_reconciliation_uses_null_safe_equality(spark):
    candles = [
        *[
            candle("cinder", *quote)
            for quote in ((0, 1), (23.5, None), (24, 3), (48, 4))
        ],
        *[candle("cinder", start, None, granularity="1d") for start in (0, 24, 49, 72)],
    ]
    reconciled = series.reconcile_daily_candles(fact(spark, candles)).select(
        "hour_count", "close", "agrees"
    )
    assert_rows_equal(reconciled, [(2, None, True), (1, 3, False), (1, 4, None)])


def test_returns_handle_day_boundaries_gaps_and_invalid_closes(spark):
    rng = random.Random(2)
    starts = sorted(rng.sample(range(400), 250) + [-90000, 5000, 9000])
    closes = [rng.choice([None, 0, *range(5, 20)]) for _ in starts[:200]] + [7] * 53
    returns = [
        (b - a) / a if a and b else None for a, b in zip([None, *closes], closes)
    ]
    expected = []
    for i, start in enumerate(starts):
        squares = [
            value**2 for value in returns[max(0, i - 23) : i + 1] if value is not None
        ]
        previous_start = hour(starts[i - 1] / 4) if i else None
        volatility = math.sqrt(fmean(squares)) if squares else None
        expected.append((hour(start / 4), previous_start, returns[i], volatility))
    candles = fact(
        spark, [candle("cinder", s / 4, close) for s, close in zip(starts, closes)]
    )
    assert_rows_equal(
        series.compute_returns(candles).drop("venue", "venue_symbol", "granularity"),
        expected,
    )


def test_spread_episodes_span_midnight_and_multiple_days(spark):
    rng, rows, expected = random.Random(4), [], []
    for granularity, step in (("1h", 1), ("1d", 24)):
        starts = {*rng.sample(range(600), 200), *range(100, 260, 2)}
        runs = []
        for start in sorted(start * step / 2 for start in starts):
            if not runs or start - runs[-1][-1] > step:
                runs.append([])
            runs[-1].append(start)
            rows.append((granularity, start, 9.9999996))
        expected += [
            (granularity, hour(run[0]), hour(run[-1]), len(run)) for run in runs
        ]
    rows += [("1h", -1, 9.99), ("1h", -2, None), ("4h", 0, 50.0)]
    rows = [
        {"granularity": g, "candle_start": hour(s), "spread_bps": bps}
        for g, s, bps in rows
    ]
    actual = spreads.find_spread_episodes(table(spark, DISLOCATION_SCHEMA, rows))
    assert_rows_equal(actual.drop("asset_pair", "peak_spread_bps"), expected)


def test_widest_spreads_break_ties_by_earliest_candle_and_venue_name(spark):
    closes = [(2, 1, 1), (1, 2, 1), (None, 5, 5), (0, 0, 0)]
    candles = [
        candle(venue, start, close)
        for start, venue_closes in enumerate(closes)
        for venue, close in zip(VENUES, venue_closes)
    ]
    actual = spreads.find_widest_spreads(fact(spark, candles)).select(
        "position", "low_venue", "high_venue"
    )
    expected = [
        (1, "cinder", "bramble"),
        (2, "bramble", "cinder"),
        (3, "cinder", "cinder"),
    ]
    assert_rows_equal(actual, expected)


def test_summary_of_empty_input_has_grand_total_row(spark):
    actual = spreads.summarize_spreads(
        fact(spark, []), table(spark, DISLOCATION_SCHEMA, [])
    )
    assert_rows_equal(actual, [(None, None, 0, 0, None, None)])


def test_peg_adjustment_removes_spread_caused_by_depeg(spark):
    candles = [candle("cinder", 0, "0.9", "DOLQ-USD")]
    for start in (0, 1):
        candles += [
            candle("cinder", start, "2.7"),
            candle("bramble", start, 3, quote_asset="DOLQ"),
            candle("kestrel", start, 50, quote_asset="EUR"),
        ]
    adjusted = prices.compute_peg_adjusted_dislocation(fact(spark, candles))
    assert_rows_equal(adjusted, [("AB-USD", "1h", hour(0), 2, 1, 2.7, 0.0)])


def test_premiums_match_brute_force_self_join(spark):
    rng = random.Random(6)
    quotes = [
        (rng.choice(VENUES), rng.randrange(4), rng.randrange(6)) for _ in range(90)
    ]
    premiums = defaultdict(list)
    for (venue_a, start_a, a), (venue_b, start_b, b) in product(quotes, quotes):
        if start_a == start_b and venue_a < venue_b and a and b:
            premiums[venue_a, venue_b].append((a - b) / b * 10_000)
    actual = prices.compute_daily_premiums(
        fact(spark, [candle(*quote) for quote in quotes])
    )
    assert_rows_equal(
        actual.drop("asset_pair", "granularity", "candle_date"),
        [
            (*venue_pair, len(bps), sum(p > 0 for p in bps), fmean(bps))
            for venue_pair, bps in premiums.items()
        ],
    )


def test_premium_preserves_difference_in_last_decimal_place(spark):
    candles = [candle("bramble", 0, "100.000000000000000001"), candle("cinder", 0, 100)]
    (row,) = prices.compute_daily_premiums(fact(spark, candles)).collect()
    assert row.above_count == 1 and math.isclose(row.mean_premium_bps, 1e-16)


def test_usd_prices_use_latest_rates_and_skip_cycles(spark):
    quotes = [
        (0, 9, "A-USD"),
        (1, 1, "A-USD"),
        (1, 3, "A-USD"),
        (2, 0, "A-USD"),
        (0, 5, "B-A"),
    ]
    quotes += [(0, 2, "X-Y"), (0, 2, "Y-X"), (0, 2, "USD-Z")]
    actual = prices.compute_usd_prices(
        fact(spark, [candle("cinder", *quote) for quote in quotes])
    )
    unpriced = [(asset, None, None, None) for asset in "XYZ"]
    priced = [("USD", 0, None, 1.0), ("A", 1, "USD", 2.0), ("B", 2, "A", 10.0)]
    assert_rows_equal(actual, priced + unpriced)
    assert_rows_equal(
        prices.compute_usd_prices(fact(spark, [])), [("USD", 0, None, 1.0)]
    )


def test_lineages_are_transitive_and_ignore_empty_strings(spark):
    mappings = ["1c", "1b", "2b", "2Z", "3d"]
    blank_mappings = [("", "d"), ("", "c"), ("3", "")]
    rows = [
        (hour(0), "v", symbol, pair, None, None)
        for symbol, pair in mappings + blank_mappings
    ]
    actual = build_pair_lineages(table(spark, PAIR_MAP_SNAPSHOT_SCHEMA, rows))
    assert_rows_equal(
        actual, [("b", "Z", 3), ("c", "Z", 3), ("Z", "Z", 3), ("d", "d", 1)]
    )


def suggestions(spark, quotes, mapped_symbols, **options):
    candles = [
        candle(venue, *quote, venue_symbol=symbol) for venue, symbol, *quote in quotes
    ]
    staged = fact(spark, candles).drop("ohlc_key", *PAIR_COLUMNS)
    return suggest_pairs(staged, pair_map(spark, mapped_symbols), **options)


def test_price_match_is_exact_at_tolerance_boundary(spark):
    closes = {"in": "100.5", "under": "99.5", "out": "100.500000000000000001"}
    quotes = [("cinder", symbol, 0, close) for symbol, close in closes.items()]
    quotes += [("bramble", "AB", 0, 100), ("bramble", "own", 0, 100)]
    assert_rows_equal(
        suggestions(spark, quotes, ["AB"]).select("venue_symbol", "suggested_pair"),
        [("in", "AB-USD"), ("under", "AB-USD"), ("out", None), ("own", None)],
    )


@pytest.mark.parametrize(
    ("crowded", "tiers"), [(0, 1024), (0, 3), (12, 1024), (1000, 1024)]
)
def test_suggestions_are_independent_of_skew_threshold(
    spark, monkeypatch, crowded, tiers
):
    monkeypatch.setattr("chandlery.analytics.suggestions._TIERS_PER_SIZE", tiers)
    rng = random.Random(7)
    mapped_symbols = [f"M{i}" for i in range(12)]
    quotes = []
    for venue, symbol in product(VENUES, [*mapped_symbols, *"abcdefghij"]):
        noise = rng.choice([0, 3, 10, 60])
        quote_probability = rng.choice([0.3, 0.9, 1])
        for start in range(30):
            if rng.random() < quote_probability:
                quotes.append(
                    (venue, symbol, start, Decimal(1000 + rng.randint(-noise, noise)))
                )

    votes, counts = defaultdict(Counter), Counter()
    for venue, symbol, start, close in (
        quote for quote in quotes if quote[1] not in mapped_symbols
    ):
        counts[venue, symbol] += 1
        matching_symbols = {
            other_symbol
            for other_venue, other_symbol, other_start, other_close in quotes
            if other_venue != venue
            and other_start == start
            and abs(close - other_close) * 200 <= other_close
        }
        votes[venue, symbol].update(
            f"{base}-USD" for base in matching_symbols.intersection(mapped_symbols)
        )
    expected = [
        (
            *key,
            count,
            *max(sorted(votes[key].items()), key=itemgetter(1), default=(None, 0)),
        )
        for key, count in counts.items()
    ]
    assert_rows_equal(
        suggestions(spark, quotes, mapped_symbols, crowded=crowded), expected
    )


@pytest.mark.parametrize("step", [0, Decimal("0.0001")])
def test_join_size_scales_linearly_for_similarly_priced_symbols(
    spark, monkeypatch, step
):
    count_votes = suggesting._count_votes
    join_sizes = Counter()

    def count_votes_spy(joined):
        join_sizes[symbol_count] += joined.count()
        return count_votes(joined)

    monkeypatch.setattr(suggesting, "_count_votes", count_votes_spy)
    for symbol_count in (20, 40):
        combinations = product(
            [("bramble", "M"), ("cinder", "u")], range(symbol_count), range(6)
        )
        quotes = [
            (venue, f"{prefix}{n}", start, 100 + n * step)
            for (venue, prefix), n, start in combinations
        ]
        actual = suggestions(
            spark, quotes, [f"M{n}" for n in range(symbol_count)], crowded=0
        )
        assert_rows_equal(
            actual.select("suggested_pair", "agreeing_count"),
            [("M0-USD", 6)] * symbol_count,
        )
    assert 0 < join_sizes[40] <= 2 * join_sizes[20] <= 40 * 6


def test_reports_support_a_fourth_venue(spark):
    closes = {"bramble": 100, "cinder": 104, "heron": 80, "kestrel": 104}
    candles = fact(spark, [candle(venue, 0, close) for venue, close in closes.items()])
    assert_rows_equal(
        spreads.find_widest_spreads(candles).select("low_venue", "high_venue"),
        [("heron", "cinder")],
    )
    assert_rows_equal(
        prices.compute_daily_premiums(candles).select(
            "venue_a", "venue_b", "mean_premium_bps"
        ),
        [
            (a, b, (closes[a] / closes[b] - 1) * 1e4)
            for a, b in product(closes, closes)
            if a < b
        ],
    )


def test_resample_uses_first_open_and_last_close(spark):
    ohlcv_by_hour = {
        1: (5, 9, 4, 6, 1),
        23: (7, 8, 2, 3, 2),
        4: (6, 7, 5, 7, 4),
        24: (3, 3, 3, 3, 8),
    }
    candles = [
        candle("cinder", start, 0) | dict(zip(AMOUNT_COLUMNS, map(Decimal, amounts)))
        for start, amounts in ohlcv_by_hour.items()
    ]
    candles.append(candle("cinder", 2, 99, granularity="1m"))
    daily_candles = series.resample(fact(spark, candles), "1h", "1d").drop(
        "venue", "venue_symbol"
    )
    assert_rows_equal(
        daily_candles,
        [("1d", hour(0), 3, 5, 9, 2, 3, 7), ("1d", hour(24), 1, 3, 3, 3, 3, 8)],
    )


def test_coverage_includes_empty_hours_and_excludes_end_bound(spark):
    candles = [
        candle("cinder", 1, 1),
        candle("kestrel", 1, 1),
        candle("cinder", 1, 1, "CD-USD"),
    ]
    candles += [candle("cinder", start, 1) for start in (0, 2.5, 3, 4)]
    candles.append(candle("cinder", 2, 1, granularity="1m"))
    coverage = series.compute_hourly_coverage(fact(spark, candles), hour(1), hour(4))
    assert_rows_equal(
        coverage.select("date_hour", "candle_count", "pair_count"),
        [(hour(1), 3, 2), (hour(2), 0, 0), (hour(3), 1, 1)],
    )


def test_histogram_bucket_includes_lower_bound(spark):
    values = [0.0, 4.99, 5.0, 4.9999999999, 99.9, 100.0, 1e9, None]
    df = table(
        spark, "granularity string, spread_bps double", [("1h", bps) for bps in values]
    )
    counts = spreads.compute_histogram(df).select("bucket", "candle_count")
    assert_rows_equal(counts, [(1, 2), (2, 2), (20, 1), (21, 2), (None, 1)])
