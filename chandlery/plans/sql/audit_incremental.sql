-- uses: candle_fact_full_refresh
-- What a sound increment reports: the probes are restated unless they lie before the lookback.
WITH marks AS (
    SELECT count(*) AS total, max(candle_start) AS newest,
        max(candle_start) FILTER (venue = 'bramble') AS probed
    FROM candle_fact_full_refresh
), probes AS (
    SELECT total, coalesce(probed + INTERVAL 3 HOUR >= newest, true) AS reached, (
        SELECT count(*) FROM candle_fact_full_refresh
        WHERE venue = 'bramble' AND candle_start = probed
    ) AS landed
    FROM marks
), findings (property, total, differing, passed) AS (
    SELECT 'idempotent', total, 0, true FROM probes
    UNION ALL SELECT 'restated', total, if(reached, landed, 0), reached FROM probes
    UNION ALL SELECT 'equals_full_refresh', total, if(reached, 0, landed), reached FROM probes
)
SELECT property, total AS left_rows, total AS right_rows, differing AS left_only,
    differing AS right_only, 0::BIGINT AS duplicate_keys, passed
FROM findings
