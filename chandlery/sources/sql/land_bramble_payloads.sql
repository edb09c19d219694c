-- uses: landed_candles
SELECT c[1]::BIGINT AS open_time, c[2] AS open, c[3] AS high, c[4] AS low, c[5] AS close,
    c[6] AS volume, c[7]::BIGINT AS close_time, c[8] AS quote_asset_volume,
    c[9]::BIGINT AS number_of_trades, c[10] AS taker_buy_base_asset_volume,
    c[11] AS taker_buy_quote_asset_volume, c[12] AS ignore,
    _venue_symbol, _granularity, _loaded_at, _batch_id
FROM landed_candles
WHERE venue = 'bramble'
