-- uses: candle_copies
WITH rounded AS (
    SELECT venue, venue_symbol, granularity, candle_start,
        round(COLUMNS(['open', 'high', 'low', 'close', 'volume']), 4)::DECIMAL(38, 4),
        _loaded_at < '2026-03-07 12:30:00' AS early,
        row_number() OVER (
            ORDER BY _loaded_at, _batch_id, c.open NULLS FIRST, c.high NULLS FIRST,
                c.low NULLS FIRST, c.close NULLS FIRST, c.volume NULLS FIRST
        ) AS recency
    FROM candle_copies c
    WHERE venue = 'cinder'
), earlier AS (
    SELECT DISTINCT ON (venue_symbol, granularity, candle_start) * EXCLUDE (early, recency)
    FROM rounded WHERE early ORDER BY recency DESC
), later AS (
    SELECT DISTINCT ON (venue_symbol, granularity, candle_start) * EXCLUDE (early, recency)
    FROM rounded ORDER BY recency DESC
)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM later EXCEPT FROM earlier)
