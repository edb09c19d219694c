-- uses: stage_cinder
SELECT venue_symbol, granularity, candle_start, _loaded_at,
    date_diff('minute', candle_start, _loaded_at) AS minutes_between,
    date_diff('hour', candle_start, _loaded_at) AS hours_between,
    date_diff('day', candle_start, _loaded_at) AS days_between,
    date_diff('month', candle_start, _loaded_at) AS months_between
FROM stage_cinder
