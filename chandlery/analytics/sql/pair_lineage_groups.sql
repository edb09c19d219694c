WITH RECURSIVE carried AS (
    SELECT DISTINCT venue, venue_symbol, asset_pair
    FROM pair_map_editions
    WHERE venue <> '' AND venue_symbol <> '' AND asset_pair <> ''
), reached (asset_pair, other) AS (
    SELECT asset_pair, asset_pair FROM carried
    UNION
    SELECT r.asset_pair, b.asset_pair
    FROM reached r
    JOIN carried a ON a.asset_pair = r.other
    JOIN carried b USING (venue, venue_symbol)
)
SELECT asset_pair, min(other) AS lineage, count(*) AS name_count FROM reached GROUP BY ALL
