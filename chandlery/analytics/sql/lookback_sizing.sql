-- uses: staged_candles
WITH finals AS (
    SELECT venue, venue_symbol, candle_start, min(c._loaded_at) AS final_since
    FROM staged_candles s
    JOIN candle_copies c USING (venue, venue_symbol, granularity, candle_start)
    WHERE granularity = '1h' AND [s.open, s.high, s.low, s.close, s.volume]
        IS NOT DISTINCT FROM [c.open, c.high, c.low, c.close, c.volume]
    GROUP BY ALL
)
SELECT venue, hours::INTEGER AS lookback_hours, count(*) AS candle_count,
    count(*) FILTER (final_since <= candle_start + to_hours(hours)) AS covered_count,
    covered_count / candle_count AS covered_share
FROM (SELECT *, unnest(generate_series(1, 48)) AS hours FROM finals)
GROUP BY venue, hours
