-- uses: raw_rows
SELECT venue || '_ohlc' AS table_name, granularity AS value, count(*) AS row_count
FROM raw_rows
WHERE granularity NOT IN ('1m', '1h', '1d')
GROUP BY ALL
