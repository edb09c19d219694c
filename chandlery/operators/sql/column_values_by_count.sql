SELECT _venue_symbol AS value, count(*) AS row_count,
    (row_number() OVER (ORDER BY count(*) DESC, _venue_symbol))::INTEGER AS position
FROM bramble_ohlc
WHERE _granularity = '1h'
GROUP BY _venue_symbol
QUALIFY position <= 20
