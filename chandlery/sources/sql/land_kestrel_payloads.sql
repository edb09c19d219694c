-- uses: landed_candles
SELECT c[1]::BIGINT AS time, c[2] AS open, c[3] AS high, c[4] AS low, c[5] AS close,
    c[6] AS vwap, c[7] AS volume, c[8]::BIGINT AS count,
    _venue_symbol, _granularity, _loaded_at, _batch_id
FROM landed_candles
WHERE venue = 'kestrel'
