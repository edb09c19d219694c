-- uses: venue_dislocation
SELECT granularity,
    CASE WHEN spread < 0 THEN 0 WHEN spread >= 100 THEN 21 ELSE floor(spread / 5) + 1 END::INTEGER
        AS bucket,
    count(*) AS candle_count
FROM (SELECT granularity, round(spread_bps, 6) AS spread FROM venue_dislocation)
GROUP BY ALL
