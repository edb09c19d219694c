-- uses: settled_candles
WITH changes AS (
    SELECT venue, venue_symbol, granularity, candle_start,
        lag(candle_start) OVER series AS previous_start,
        CASE WHEN close > 0 AND lag(close) OVER series > 0 THEN
            (close - lag(close) OVER series)::VARCHAR::DOUBLE
                / (lag(close) OVER series)::VARCHAR::DOUBLE
        END AS simple_return
    FROM settled_candles
    WINDOW series AS (PARTITION BY venue, venue_symbol, granularity ORDER BY candle_start)
)
SELECT *, sqrt(list_avg(list(simple_return * simple_return) OVER (
    PARTITION BY venue, venue_symbol, granularity ORDER BY candle_start ROWS 23 PRECEDING
))) AS volatility_24
FROM changes
