-- uses: settled_candles
-- Here and elsewhere, a cast by way of text gives the double that is nearest to a decimal.
SELECT asset_pair, granularity, candle_start, count(*) AS venue_count,
    min(close) AS min_close, max(close) AS max_close,
    sum(close)::VARCHAR::DOUBLE / count(close) AS mean_close, sum(volume) AS total_volume
FROM settled_candles
GROUP BY ALL
