SELECT time AS raw_time, open AS raw_open, high AS raw_high, low AS raw_low, close AS raw_close,
    volume AS raw_volume, _venue_symbol AS raw__venue_symbol, _granularity AS raw__granularity,
    _loaded_at AS raw__loaded_at
FROM kestrel_ohlc
