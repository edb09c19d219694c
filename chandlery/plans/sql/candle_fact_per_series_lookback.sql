-- uses: run_candidates
SELECT DISTINCT ON (venue, venue_symbol, granularity, candle_start) * EXCLUDE (run, mark)
FROM (
    SELECT *, max(candle_start) OVER (
        PARTITION BY venue, venue_symbol, granularity
        ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM run_candidates
)
WHERE mark IS NULL OR candle_start + INTERVAL 3 HOUR >= mark
ORDER BY run DESC
