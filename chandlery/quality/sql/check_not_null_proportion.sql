SELECT _venue_symbol, count(*) AS row_count, count(vwap) / count(*) AS not_null_proportion
FROM kestrel_ohlc
GROUP BY ALL
HAVING 20 * count(vwap) < 19 * count(*)
