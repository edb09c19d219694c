-- uses: judged_rows
SELECT venue, venue_symbol, granularity,
    try(make_timestamp(epoch * (1000000 // ticks_per_second))) AS candle_start,
    try_cast(COLUMNS(['open', 'high', 'low', 'close', 'volume']) AS DECIMAL(38, 18)),
    _loaded_at, _batch_id
FROM judged_rows
WHERE bad_field IS NULL
