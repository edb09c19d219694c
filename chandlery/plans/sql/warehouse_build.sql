-- uses: stage_bramble, stage_cinder, stage_kestrel, venue_dislocation
SELECT 'seeds' AS layer, 'pair_map' AS relation, 'table' AS kind, count(*) AS row_count,
    NULL::TIMESTAMP AS newest_start
FROM pair_map
UNION ALL SELECT 'staging', 'stage_bramble', 'view', count(*), max(candle_start) FROM stage_bramble
UNION ALL SELECT 'staging', 'stage_cinder', 'view', count(*), max(candle_start) FROM stage_cinder
UNION ALL SELECT 'staging', 'stage_kestrel', 'view', count(*), max(candle_start) FROM stage_kestrel
UNION ALL SELECT 'intermediate', 'unify_venue_candles', 'view', count(*), max(candle_start)
    FROM unify_venue_candles
UNION ALL SELECT 'marts', 'candle_fact', 'table', count(*), max(candle_start)
    FROM candle_fact_full_refresh
UNION ALL SELECT 'marts', 'venue_dislocation', 'table', count(*), max(candle_start)
    FROM venue_dislocation
UNION ALL SELECT 'snapshots', 'pair_map_snapshot', 'table', count(*), NULL FROM pair_map
