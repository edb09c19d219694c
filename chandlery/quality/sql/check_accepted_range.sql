SELECT 'close' AS column_name, close AS value, _venue_symbol, _granularity, time, _batch_id
FROM cinder_ohlc
WHERE close <= 0
UNION ALL
SELECT 'open', open, _venue_symbol, _granularity, time, _batch_id
FROM cinder_ohlc
WHERE open < low OR open > high
