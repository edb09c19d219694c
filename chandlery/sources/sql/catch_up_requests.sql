-- uses: candle_fact_full_refresh
WITH RECURSIVE filled AS (
    SELECT (venue, venue_symbol, granularity) AS series, epoch_us(candle_start) // step AS slot,
        step, page
    FROM candle_fact_full_refresh
    JOIN (VALUES ('1s', 1000000), ('1m', 60000000), ('1h', 3600000000), ('1d', 86400000000))
        AS steps (granularity, step) USING (granularity)
    JOIN (VALUES ('bramble', 500), ('cinder', 300), ('kestrel', 720))
        AS pages (venue, page) USING (venue)
    WHERE candle_start >= '2026-02-27' AND candle_start < '2026-03-10'
        AND epoch_us(candle_start) % step = 0
), missing AS (
    SELECT series, step, page, unnest(range(min(slot), max(slot))) AS slot
    FROM filled
    GROUP BY series, step, page
    EXCEPT
    SELECT series, step, page, slot FROM filled
), requests AS (
    SELECT series, min(slot) AS begins FROM missing GROUP BY series
    UNION ALL
    SELECT series, min(slot)
    FROM requests JOIN missing USING (series)
    WHERE slot >= begins + page
    GROUP BY series
)
SELECT series[1] AS venue, series[2] AS venue_symbol, series[3] AS granularity,
    make_timestamp(begins * step) AS first_start, make_timestamp(max(slot) * step) AS last_start,
    max(slot) - begins + 1 AS slot_count, count(*) AS missing_count
FROM requests JOIN missing USING (series)
WHERE slot >= begins AND slot < begins + page
GROUP BY series, begins, step
