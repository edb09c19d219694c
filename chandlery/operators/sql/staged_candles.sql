-- uses: candle_copies
SELECT DISTINCT ON (venue, venue_symbol, granularity, candle_start) *
FROM candle_copies
ORDER BY _loaded_at DESC, _batch_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST
