-- uses: hour_spine, candle_fact_full_refresh
SELECT date_hour, generated_number, count(ohlc_key) AS candle_count,
    count(DISTINCT asset_pair) AS pair_count
FROM hour_spine
LEFT JOIN candle_fact_full_refresh ON candle_start = date_hour AND granularity = '1h'
GROUP BY ALL
