SELECT _venue_symbol, _granularity, time, close,
    md5(array_to_string([coalesce(f, '_dbt_utils_surrogate_key_null_') FOR f IN fields], '-'))
        AS row_key,
    md5(array_to_string([coalesce(f, '') FOR f IN fields], '-')) AS legacy_key
FROM (SELECT *, [_venue_symbol, _granularity, time::VARCHAR, close] AS fields FROM kestrel_ohlc)
