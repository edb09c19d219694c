-- uses: staged_candles, pair_map_history
SELECT s.venue, s.venue_symbol, granularity, candle_start, close, asset_pair, base_asset,
    quote_asset, valid_from
FROM staged_candles s
ASOF LEFT JOIN pair_map_history h
    ON s.venue = h.venue AND s.venue_symbol = h.venue_symbol AND candle_start >= valid_from
