-- uses: settled_candles
WITH closes AS (
    SELECT asset_pair, granularity, candle_start, quote_asset, close::VARCHAR::DOUBLE AS price
    FROM settled_candles
    WHERE close > 0 AND ends_with(asset_pair, '-USD')
), rates AS (
    SELECT granularity, candle_start, avg(price) AS rate
    FROM closes
    WHERE asset_pair = 'DOLQ-USD' AND quote_asset = 'USD'
    GROUP BY ALL
), spreads AS (
    SELECT asset_pair, granularity, candle_start, count(*) AS venue_count,
        count(*) FILTER (quote_asset = 'DOLQ') AS converted_count, avg(dollars) AS mean_close,
        (max(dollars) - min(dollars)) / avg(dollars) * 10000 AS spread
    FROM (
        SELECT *, CASE quote_asset WHEN 'USD' THEN price WHEN 'DOLQ' THEN price * rate END
            AS dollars
        FROM closes LEFT JOIN rates USING (granularity, candle_start)
    )
    WHERE dollars IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (spread), if(spread < 0.00001, 0, spread) AS spread_bps
FROM spreads
WHERE venue_count >= 2
