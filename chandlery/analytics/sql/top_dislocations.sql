-- uses: venue_dislocation
WITH ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY asset_pair, granularity ORDER BY round(spread_bps, 6) DESC, candle_start
    ))::INTEGER AS position
    FROM venue_dislocation
    WHERE spread_bps IS NOT NULL
    QUALIFY position <= 5
)
SELECT asset_pair, granularity, position, candle_start, spread_bps,
    min(venue) FILTER (close = min_close) AS low_venue,
    min(venue) FILTER (close = max_close) AS high_venue
FROM ranked JOIN settled_candles USING (asset_pair, granularity, candle_start)
GROUP BY ALL
