SELECT asset_pair,
    lower(coalesce(asset_pair, '')).regexp_replace('[ -]+', '_', 'g')
        .regexp_replace('[^a-z0-9_]', '', 'g').regexp_replace('^([0-9])', '_\1') AS slug,
    count(*) AS row_count
FROM pair_map_editions
GROUP BY asset_pair
