-- uses: candle_fact_full_refresh
WITH days AS (
    SELECT venue, venue_symbol, candle_start::DATE AS candle_date, count(*) AS hour_count,
        first(open ORDER BY candle_start) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY candle_start) AS close, sum(volume) AS volume
    FROM candle_fact_full_refresh
    WHERE granularity = '1h'
    GROUP BY ALL
)
SELECT d.*, CASE WHEN f.ohlc_key IS NOT NULL THEN [d.open, d.high, d.low, d.close, d.volume]
    IS NOT DISTINCT FROM [f.open, f.high, f.low, f.close, f.volume] END AS agrees
FROM days d
LEFT JOIN candle_fact_full_refresh f ON f.venue = d.venue AND f.venue_symbol = d.venue_symbol
    AND f.granularity = '1d' AND f.candle_start = d.candle_date::TIMESTAMP
