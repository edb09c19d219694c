-- uses: candle_fact_full_refresh
SELECT venue, venue_symbol, candle_start,
    lag(candle_start) OVER (PARTITION BY venue, venue_symbol ORDER BY candle_start)
        AS previous_start
FROM candle_fact_full_refresh
WHERE granularity = '1h'
QUALIFY candle_start <> previous_start + INTERVAL 1 HOUR
