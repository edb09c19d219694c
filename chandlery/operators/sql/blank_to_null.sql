SELECT saved_at, nullif(venue, '') AS venue, nullif(venue_symbol, '') AS venue_symbol,
    nullif(asset_pair, '') AS asset_pair, nullif(base_asset, '') AS base_asset,
    nullif(quote_asset, '') AS quote_asset
FROM pair_map_editions
