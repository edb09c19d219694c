SELECT _venue_symbol, _granularity, time,
    (SELECT if(count(*) = 0, -1, max(time)) FROM cinder_ohlc WHERE _granularity = '1h')
        AS newest_hourly,
    (SELECT if(count(*) = 0, -1, max(time)) FROM cinder_ohlc WHERE _granularity = '1w')
        AS newest_weekly
FROM cinder_ohlc
