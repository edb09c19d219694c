-- uses: candle_fact_full_refresh
SELECT venue, venue_symbol, granularity, asset_pair, candle_start, close, _loaded_at
FROM candle_fact_full_refresh
QUALIFY candle_start = max(candle_start) OVER (PARTITION BY venue, venue_symbol, granularity)
