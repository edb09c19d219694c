WITH raw AS (
    SELECT *, count(*) OVER (PARTITION BY _venue_symbol, _granularity, time, _batch_id) AS copies,
        _venue_symbol IN (SELECT venue_symbol FROM pair_map WHERE venue = 'cinder') AS mapped
    FROM cinder_ohlc
), counts (check_name, failures, warn_above, error_above) AS (
    SELECT 'batch_present', count(*), 0, 0 FROM raw WHERE _batch_id IS NULL
    UNION ALL SELECT 'close_present', count(*), 1000, 10000 FROM raw WHERE close IS NULL
    UNION ALL SELECT 'hourly_volume', count(*), 0, 0 FROM raw
        WHERE _granularity = '1h' AND volume < 0
    UNION ALL SELECT 'high_low', count(*), 0, NULL FROM raw WHERE high < low
    UNION ALL SELECT 'once_per_batch', count(*), 0, 500 FROM raw WHERE copies > 1
    UNION ALL SELECT 'symbol_mapped', count(*), 0, 0 FROM raw WHERE NOT mapped
)
SELECT check_name, failures, CASE
    WHEN failures > error_above THEN 'error' WHEN failures > warn_above THEN 'warn' ELSE 'pass'
END AS status
FROM counts
