WITH usable AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM pair_map_editions)
    WHERE venue IS NOT NULL AND venue_symbol IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY saved_at, venue, venue_symbol) = 1
), changes AS (
    SELECT *
    FROM usable
    QUALIFY [asset_pair, base_asset, quote_asset] IS DISTINCT FROM
        lag([asset_pair, base_asset, quote_asset])
            OVER (PARTITION BY venue, venue_symbol ORDER BY saved_at)
)
SELECT md5(venue || '-' || venue_symbol) AS venue_pair_key, * EXCLUDE (saved_at),
    saved_at AS valid_from,
    lead(saved_at) OVER (PARTITION BY venue, venue_symbol ORDER BY saved_at) AS valid_to
FROM changes
