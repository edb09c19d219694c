SELECT *, CASE
    WHEN venue IS NULL OR venue_symbol IS NULL THEN 'null_key'
    WHEN count(*) OVER (PARTITION BY saved_at, venue, venue_symbol) > 1 THEN 'conflicting_rows'
END AS fault
FROM (SELECT *, count(*) AS row_count FROM pair_map_editions GROUP BY ALL)
QUALIFY fault IS NOT NULL
