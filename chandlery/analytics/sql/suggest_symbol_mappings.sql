-- uses: candle_fact_full_refresh
WITH unmapped AS (
    SELECT *
    FROM staged_candles ANTI JOIN pair_map USING (venue, venue_symbol)
    WHERE granularity = '1h' AND close > 0
), best AS (
    SELECT u.venue, u.venue_symbol, asset_pair, count(DISTINCT candle_start) AS agreeing
    FROM unmapped u JOIN candle_fact_full_refresh f USING (granularity, candle_start)
    WHERE f.venue <> u.venue AND f.close > 0 AND try(abs(u.close - f.close) * 200) <= f.close
    GROUP BY u.venue, u.venue_symbol, asset_pair
    QUALIFY row_number() OVER (
        PARTITION BY u.venue, u.venue_symbol ORDER BY agreeing DESC, asset_pair
    ) = 1
)
SELECT venue, venue_symbol, count(*) AS candle_count, asset_pair AS suggested_pair,
    coalesce(agreeing, 0) AS agreeing_count
FROM unmapped LEFT JOIN best USING (venue, venue_symbol)
GROUP BY ALL
