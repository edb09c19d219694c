SELECT DISTINCT *
FROM (
    SELECT unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name,
        unnest([open, high, low, close, volume]) AS value
    FROM bramble_ohlc
)
WHERE value IN ('NaN', 'Infinity', 'n/a', 'null', '')
