-- uses: landed_candles
SELECT venue, _venue_symbol, _granularity, _batch_id, count(*) AS row_count,
    min(c[1]::BIGINT) AS first_epoch, max(c[1]::BIGINT) AS last_epoch
FROM landed_candles
GROUP BY ALL
