"""Shared column groups, keys and table schemas."""

AMOUNT_TYPE = "decimal(38,18)"
AMOUNT_COLUMNS = ("open", "high", "low", "close", "volume")

SYMBOL_KEY = ("venue", "venue_symbol")
SERIES_KEY = (*SYMBOL_KEY, "granularity")
CANDLE_KEY = (*SERIES_KEY, "candle_start")
# CANDLE_KEY with the most selective columns first, which Spark sorts fastest.
CANDLE_SORT_KEY = ("venue_symbol", "candle_start", "granularity", "venue")
# Range partitioning key that colocates each hour's candles. The other key columns are often
# constant, and Spark reshuffles if it prunes one from the grouping but not from the partitioning.
CANDLE_TIME_KEY = ("candle_start", "venue_symbol")

PAIR_COLUMNS = ("asset_pair", "base_asset", "quote_asset")
PAIR_MAP_COLUMNS = (*SYMBOL_KEY, *PAIR_COLUMNS)
PAIR_MAP_REQUIRED = (*SYMBOL_KEY, "asset_pair", "quote_asset")

MARKET_KEY = ("asset_pair", "granularity")
MARKET_CANDLE_KEY = (*MARKET_KEY, "candle_start")

LOAD_COLUMNS = ("_loaded_at", "_batch_id")
# Deduplication keeps the version of a candle that sorts highest in this order. The amounts only
# break ties within a load, so the result never depends on row order.
DEDUP_ORDER = (*LOAD_COLUMNS, *AMOUNT_COLUMNS)

UNIFIED_COLUMNS = (
    *SYMBOL_KEY,
    *PAIR_COLUMNS,
    "granularity",
    "candle_start",
    *AMOUNT_COLUMNS,
    *LOAD_COLUMNS,
)

# Duration in seconds of each known granularity.
GRANULARITY_SECONDS = {"1s": 1, "1m": 60, "1h": 3_600, "1d": 86_400}

PAYLOAD_SCHEMA = (
    "payload_id bigint, batch_id string, venue string, venue_symbol string, granularity string, "
    "fetched_at timestamp_ntz, url string, http_status int, body string"
)
SERIES_SCHEMA = ", ".join(f"{name} string" for name in SERIES_KEY)
CANDLE_KEY_SCHEMA = f"{SERIES_SCHEMA}, candle_start timestamp_ntz"
REJECT_SCHEMA = (
    f"{SERIES_SCHEMA}, epoch bigint, bad_field string, bad_text string, "
    "_loaded_at timestamp_ntz, _batch_id string"
)
PAIR_MAP_SCHEMA = ", ".join(f"{name} string" for name in PAIR_MAP_COLUMNS)
PAIR_MAP_SNAPSHOT_SCHEMA = f"saved_at timestamp_ntz, {PAIR_MAP_SCHEMA}"
PAIR_HISTORY_SCHEMA = f"venue_pair_key string, {PAIR_MAP_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz"
ROUTE_SCHEMA = "route_id bigint, venue string, lat_1 double, lon_1 double, lat_2 double, lon_2 double"
FACT_SCHEMA = (
    f"ohlc_key string, {PAIR_MAP_SCHEMA}, granularity string, candle_start timestamp_ntz, "
    f"open {AMOUNT_TYPE}, high {AMOUNT_TYPE}, low {AMOUNT_TYPE}, close {AMOUNT_TYPE}, volume {AMOUNT_TYPE}, "
    "_loaded_at timestamp_ntz, _batch_id string"
)
DISLOCATION_SCHEMA = (
    "asset_pair string, granularity string, candle_start timestamp_ntz, venue_count bigint, "
    f"min_close {AMOUNT_TYPE}, max_close {AMOUNT_TYPE}, mean_close double, spread_abs {AMOUNT_TYPE}, "
    f"spread_bps double, total_volume {AMOUNT_TYPE}"
)
