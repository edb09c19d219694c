SELECT time, _venue_symbol, _granularity, _batch_id,
    unnest(['open', 'high', 'low', 'close', 'vwap', 'volume', 'count']) AS field_name,
    unnest([open, high, low, close, vwap, volume, "count"::VARCHAR]) AS value
FROM kestrel_ohlc
