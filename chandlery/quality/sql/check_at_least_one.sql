SELECT _venue_symbol, _granularity, count(*) AS row_count
FROM kestrel_ohlc
GROUP BY ALL
HAVING count(vwap) = 0
