-- All raw rows with their amounts as text.
SELECT 'bramble' AS venue, _venue_symbol AS venue_symbol, _granularity AS granularity,
    open_time AS epoch, 1000 AS ticks_per_second, open, high, low, close, volume,
    _loaded_at, _batch_id
FROM bramble_ohlc
UNION ALL
SELECT 'cinder', _venue_symbol, _granularity, time, 1, open::VARCHAR, high::VARCHAR, low::VARCHAR,
    close::VARCHAR, volume::VARCHAR, _loaded_at, _batch_id
FROM cinder_ohlc
UNION ALL
SELECT 'kestrel', _venue_symbol, _granularity, time, 1, open, high, low, close, volume,
    _loaded_at, _batch_id
FROM kestrel_ohlc
