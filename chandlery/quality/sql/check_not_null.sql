SELECT column_name, _venue_symbol, _granularity, open_time, _batch_id
FROM (
    SELECT *, unnest(['open_time', 'open', 'high', 'low', 'close', 'volume']) AS column_name,
        unnest([open_time::VARCHAR, open, high, low, close, volume]) AS value
    FROM bramble_ohlc
)
WHERE value IS NULL
