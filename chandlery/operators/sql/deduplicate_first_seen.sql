SELECT DISTINCT ON (_venue_symbol, _granularity, time) *
FROM cinder_ohlc
ORDER BY _loaded_at, _batch_id, open NULLS LAST, high NULLS LAST, low NULLS LAST,
    close NULLS LAST, volume NULLS LAST
