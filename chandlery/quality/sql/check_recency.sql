-- uses: raw_rows
SELECT venue, venue_symbol, granularity, max(_loaded_at) AS most_recent,
    TIMESTAMP '2026-03-08 12:00:00' AS threshold
FROM raw_rows
GROUP BY venue, venue_symbol, granularity
HAVING most_recent < threshold
