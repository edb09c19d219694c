-- uses: staged_candles
SELECT m.venue, m.venue_symbol, asset_pair, base_asset, quote_asset,
    s.* EXCLUDE (venue, venue_symbol)
FROM staged_candles s JOIN pair_map m USING (venue, venue_symbol)
