-- uses: candle_fact_full_refresh
SELECT venue, venue_symbol, '1m' AS granularity,
    date_trunc('minute', f.candle_start) AS candle_start, count(*) AS part_count,
    first(open ORDER BY f.candle_start) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY f.candle_start) AS close, sum(volume) AS volume
FROM candle_fact_full_refresh f
WHERE f.granularity = '1s'
GROUP BY ALL
