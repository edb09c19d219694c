-- uses: landed_candles
SELECT c[1]::BIGINT AS time, c[2]::DECIMAL(38, 18) AS low, c[3]::DECIMAL(38, 18) AS high,
    c[4]::DECIMAL(38, 18) AS open, c[5]::DECIMAL(38, 18) AS close, c[6]::DECIMAL(38, 18) AS volume,
    _venue_symbol, _granularity, _loaded_at, _batch_id
FROM landed_candles
WHERE venue = 'cinder'
