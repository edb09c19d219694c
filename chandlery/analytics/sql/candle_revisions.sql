-- uses: candle_copies
SELECT venue, venue_symbol, granularity, candle_start, count(*) AS landings,
    count(DISTINCT [open, high, low, close, volume]) AS versions,
    min(_loaded_at) AS first_loaded_at, first(close ORDER BY recency) AS first_close,
    max(_loaded_at) AS last_loaded_at, last(close ORDER BY recency) AS last_close
FROM (
    SELECT *, row_number() OVER (
        ORDER BY _loaded_at, _batch_id, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
            close NULLS FIRST, volume NULLS FIRST
    ) AS recency
    FROM candle_copies
)
GROUP BY ALL
HAVING versions > 1
