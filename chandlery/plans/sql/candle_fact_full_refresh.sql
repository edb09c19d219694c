-- uses: unify_venue_candles
SELECT md5(concat_ws('-', venue, venue_symbol, granularity, candle_start::VARCHAR)) AS ohlc_key, *
FROM unify_venue_candles
