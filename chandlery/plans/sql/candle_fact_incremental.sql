-- uses: run_candidates
-- A run always stores its newest candidate, so the mark is the newest of all earlier candidates.
SELECT DISTINCT ON (venue, venue_symbol, granularity, candle_start) * EXCLUDE (run)
FROM run_candidates c
WHERE candle_start + INTERVAL 3 HOUR >= (
    SELECT coalesce(max(candle_start), TIMESTAMP 'epoch') FROM run_candidates WHERE run < c.run
)
ORDER BY run DESC
