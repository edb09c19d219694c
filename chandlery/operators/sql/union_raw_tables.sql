SELECT 'bramble_ohlc' AS source_relation, * FROM bramble_ohlc
UNION ALL BY NAME
SELECT 'cinder_ohlc' AS source_relation, * EXCLUDE (open, high, low, close, volume),
    COLUMNS(['open', 'high', 'low', 'close', 'volume'])::VARCHAR
FROM cinder_ohlc
UNION ALL BY NAME
SELECT 'kestrel_ohlc' AS source_relation, * FROM kestrel_ohlc
