SELECT _venue_symbol, _granularity, open_time, _batch_id, count(*) AS row_count
FROM bramble_ohlc
GROUP BY ALL
HAVING row_count > 1
