-- uses: hour_spine, candle_fact_full_refresh
WITH observed AS (
    SELECT venue, venue_symbol, candle_start, close
    FROM candle_fact_full_refresh SEMI JOIN hour_spine ON candle_start = date_hour
    WHERE granularity = '1h' AND close IS NOT NULL
), hours AS (
    SELECT venue, venue_symbol,
        unnest(generate_series(min(candle_start), max(candle_start), INTERVAL 1 HOUR)) AS date_hour
    FROM observed
    GROUP BY venue, venue_symbol
)
SELECT h.*, close, candle_start AS source_start, candle_start < date_hour AS is_filled
FROM hours h
ASOF JOIN observed o
    ON h.venue = o.venue AND h.venue_symbol = o.venue_symbol AND date_hour >= candle_start
