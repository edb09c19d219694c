SELECT column_name, saved_at, venue, venue_symbol
FROM (
    SELECT *,
        unnest(['venue', 'venue_symbol', 'asset_pair', 'base_asset', 'quote_asset']) AS column_name,
        unnest([venue, venue_symbol, asset_pair, base_asset, quote_asset]) AS value
    FROM pair_map_editions
)
WHERE regexp_full_match(value, ' *')
