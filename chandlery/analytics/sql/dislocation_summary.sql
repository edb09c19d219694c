-- uses: venue_dislocation
SELECT asset_pair, granularity, count(ohlc_key) AS candle_count,
    count(venue_count) AS comparable_count, avg(spread_bps) AS mean_spread_bps,
    max(spread_bps) AS max_spread_bps
FROM (FROM candle_fact_full_refresh UNION ALL BY NAME FROM venue_dislocation)
GROUP BY GROUPING SETS ((asset_pair, granularity), ())
