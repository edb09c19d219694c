-- uses: candle_fact_full_refresh, candle_fact_incremental
SELECT venue, venue_symbol, granularity, candle_start,
    CASE
        WHEN s.ohlc_key IS NULL THEN 'missing'
        WHEN [s.open, s.high, s.low, s.close, s.volume]
            IS DISTINCT FROM [c.open, c.high, c.low, c.close, c.volume] THEN 'stale_values'
        WHEN s._loaded_at <> c._loaded_at OR s._batch_id <> c._batch_id THEN 'stale_provenance'
    END AS drift,
    s.close AS stored_close, c.close AS current_close
FROM candle_fact_full_refresh c
LEFT JOIN candle_fact_incremental s USING (venue, venue_symbol, granularity, candle_start)
WHERE drift IS NOT NULL
