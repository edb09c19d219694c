SELECT _venue_symbol, _granularity, any_value(close) AS only_close
FROM cinder_ohlc
GROUP BY ALL
HAVING count(DISTINCT close) = 1
