WITH in_use AS (
    SELECT asset_pair, count(*) AS num_rows FROM pair_map GROUP BY ALL
), edited AS (
    SELECT asset_pair, count(*) AS num_rows
    FROM pair_map_editions
    WHERE saved_at = (SELECT max(saved_at) FROM pair_map_editions)
    GROUP BY ALL
)
SELECT 'a' AS side, * FROM (FROM in_use EXCEPT FROM edited)
UNION ALL
SELECT 'b', * FROM (FROM edited EXCEPT FROM in_use)
