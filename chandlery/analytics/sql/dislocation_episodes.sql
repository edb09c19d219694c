-- uses: venue_dislocation
WITH wide AS (
    SELECT *, candle_start > to_seconds(step)
        + lag(candle_start) OVER (PARTITION BY asset_pair, granularity ORDER BY candle_start)
        AS after_break
    FROM venue_dislocation
    JOIN (VALUES ('1s', 1), ('1m', 60), ('1h', 3600), ('1d', 86400)) steps (granularity, step)
        USING (granularity)
    WHERE round(spread_bps, 6) >= 10
), numbered AS (
    SELECT *, count(*) FILTER (after_break)
        OVER (PARTITION BY asset_pair, granularity ORDER BY candle_start) AS episode
    FROM wide
)
SELECT asset_pair, granularity, min(candle_start) AS first_start, max(candle_start) AS last_start,
    count(*) AS candle_count, max(spread_bps) AS peak_spread_bps
FROM numbered
GROUP BY asset_pair, granularity, episode
