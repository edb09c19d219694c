-- uses: candle_copies
-- What a full refresh would give at each of three runs.
SELECT DISTINCT ON (run, venue, venue_symbol, granularity, candle_start)
    run, md5(concat_ws('-', venue, venue_symbol, granularity, candle_start::VARCHAR)) AS ohlc_key,
    venue, venue_symbol, asset_pair, base_asset, quote_asset, c.* EXCLUDE (venue, venue_symbol)
FROM candle_copies c
JOIN pair_map USING (venue, venue_symbol)
JOIN (
    VALUES (1, TIMESTAMP '2026-03-04 12:30:00'), (2, TIMESTAMP '2026-03-07 12:30:00'),
        (3, TIMESTAMP 'infinity')
) runs (run, ran_at) ON _loaded_at < ran_at
ORDER BY _loaded_at DESC, _batch_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST
