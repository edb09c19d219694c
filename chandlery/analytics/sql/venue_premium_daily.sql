-- uses: settled_candles
SELECT asset_pair, granularity, candle_start::DATE AS candle_date, a.venue AS venue_a,
    b.venue AS venue_b, count(*) AS match_count, count(*) FILTER (a.close > b.close) AS above_count,
    avg((a.close - b.close)::VARCHAR::DOUBLE / b.close::VARCHAR::DOUBLE * 10000) AS mean_premium_bps
FROM settled_candles a JOIN settled_candles b USING (asset_pair, granularity, candle_start)
WHERE a.venue < b.venue AND a.close > 0 AND b.close > 0
GROUP BY ALL
