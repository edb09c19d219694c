WITH earlier AS (
    SELECT * EXCLUDE (_loaded_at, _batch_id) FROM bramble_ohlc
    WHERE _loaded_at < '2026-03-07 12:30:00'
), later AS (
    SELECT * EXCLUDE (_loaded_at, _batch_id) FROM bramble_ohlc
    WHERE _loaded_at >= '2026-03-07 12:30:00'
)
SELECT (SELECT count(*) FROM (FROM earlier EXCEPT FROM later)) AS left_only,
    (SELECT count(*) FROM (FROM later EXCEPT FROM earlier)) AS right_only
