-- uses: settled_candles
WITH RECURSIVE rates AS (
    SELECT base_asset, quote_asset, sum(close)::VARCHAR::DOUBLE / count(*) AS rate
    FROM settled_candles
    WHERE granularity = '1h' AND close > 0 AND base_asset IS NOT NULL
    GROUP BY base_asset, quote_asset, candle_start
    QUALIFY candle_start = max(candle_start) OVER (PARTITION BY base_asset, quote_asset)
), chains (asset, hops, via_asset, usd_price, route) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE, ['USD']
    UNION ALL
    SELECT base_asset, hops + 1, quote_asset, rate * usd_price, list_prepend(base_asset, route)
    FROM chains JOIN rates ON quote_asset = asset
    WHERE NOT list_contains(route, base_asset)
), assets (asset) AS (
    SELECT 'USD' UNION SELECT base_asset FROM rates UNION SELECT quote_asset FROM rates
)
SELECT DISTINCT ON (asset) asset, hops, via_asset, usd_price
FROM assets LEFT JOIN chains USING (asset)
ORDER BY hops, route
