-- uses: cross_venue_stats
SELECT * EXCLUDE (total_volume), max_close - min_close AS spread_abs,
    if(mean_close > 0, spread_abs::VARCHAR::DOUBLE / mean_close * 10000, NULL) AS spread_bps,
    total_volume
FROM cross_venue_stats
WHERE venue_count >= 2
