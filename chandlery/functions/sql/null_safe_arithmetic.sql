SELECT _venue_symbol, _granularity, time, _batch_id,
    try(coalesce(open, 0) + coalesce(high, 0) + coalesce(low, 0) + coalesce(close, 0)) AS price_sum,
    try(coalesce(close, 0) - coalesce(open, 0)) AS price_move,
    try(coalesce(high, 0) - coalesce(low, 0)) AS price_range,
    price_move::VARCHAR::DOUBLE / nullif(price_range, 0)::VARCHAR::DOUBLE AS move_share
FROM cinder_ohlc
