"""Data quality checks run on every warehouse build."""

from collections.abc import Sequence

from chandlery.quality.suite import Check
from chandlery.schema import (
    AMOUNT_COLUMNS,
    CANDLE_KEY,
    MARKET_CANDLE_KEY,
    PAIR_MAP_REQUIRED,
    SYMBOL_KEY,
)
from chandlery.sources.feeds import FEEDS, Feed

# These rules catch a venue reordering its fields before incorrect prices reach a report.
PRICE_RULES = {
    "high_low": "high >= low",
    "high_body": "high >= open and high >= close",
    "low_body": "low <= open and low <= close",
}
STAGING_RULES = PRICE_RULES | {"volume_sign": "volume >= 0"}
SPREAD_RULES = {
    "spread_sign": "spread_abs >= 0",
    "close_order": "max_close >= min_close",
    "several_venues": "venue_count > 1",
}


def declared_checks(
    feeds: Sequence[Feed] = FEEDS, fact_name: str = "candle_fact"
) -> list[Check]:
    """Build the not-null, unique key and row-level checks for each relation."""
    suite = []
    for feed in feeds:
        required_columns = (*CANDLE_KEY, *AMOUNT_COLUMNS)
        suite += _build_relation_checks(
            f"stage_{feed.venue}", required_columns, CANDLE_KEY, STAGING_RULES
        )
    suite += _build_relation_checks(
        "unify_venue_candles",
        ("venue", "asset_pair", "candle_start", "close"),
        CANDLE_KEY,
        {},
    )
    suite += _build_relation_checks(
        fact_name,
        ("ohlc_key", "venue", "asset_pair", "quote_asset", "candle_start", "close"),
        ("ohlc_key",),
        PRICE_RULES,
    )
    suite += _build_relation_checks(
        "venue_dislocation",
        ("candle_start", "venue_count", "spread_abs", "spread_bps"),
        MARKET_CANDLE_KEY,
        SPREAD_RULES,
    )
    return suite + _build_relation_checks("pair_map", PAIR_MAP_REQUIRED, SYMBOL_KEY, {})


def _build_relation_checks(
    relation: str,
    required_columns: Sequence[str],
    unique_key: Sequence[str],
    row_rules: dict[str, str],
) -> list[Check]:
    return [
        *[
            Check(relation, f"not_null:{name}", "not_null", {"column": name})
            for name in required_columns
        ],
        Check(
            relation,
            "unique",
            "unique_combination",
            {"columns": unique_key, "screen": True},
        ),
        *[
            Check(relation, name, "expression_is_true", {"expression": rule})
            for name, rule in row_rules.items()
        ],
    ]
