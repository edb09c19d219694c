-- uses: candle_fact_full_refresh
SELECT *
FROM candle_fact_full_refresh
QUALIFY candle_start < max(candle_start) OVER (PARTITION BY venue, venue_symbol, granularity)
