-- uses: candle_fact_full_refresh, landed_candles
WITH landed AS (
    SELECT venue, _venue_symbol AS venue_symbol, _granularity AS granularity,
        c[1]::HUGEINT * if(venue = 'bramble', 1, 1000) AS millis,
        if(venue = 'cinder', c[4], c[2]) AS open, c[3] AS high,
        if(venue = 'cinder', c[2], c[4]) AS low, c[5] AS close,
        if(venue = 'kestrel', c[7], c[6]) AS volume, _loaded_at, _batch_id
    FROM landed_candles
), restated AS (
    SELECT venue, venue_symbol, asset_pair, granularity,
        try(epoch_ms(millis::BIGINT)) AS candle_start,
        try_cast(COLUMNS(['open', 'high', 'low', 'close', 'volume']) AS DECIMAL(38, 18)),
        _loaded_at, _batch_id
    FROM landed JOIN pair_map USING (venue, venue_symbol)
    WHERE millis BETWEEN 0 AND 253402300799999
        AND millis + 3 * 3600000
            >= (SELECT coalesce(epoch_ms(max(candle_start)), 0) FROM candle_fact_full_refresh)
        AND len([
            amount FOR amount IN [open, high, low, close, volume]
            IF amount IS NOT NULL AND try_cast(amount AS DECIMAL(38, 18)) IS NULL
        ]) = 0
), fact AS (
    SELECT DISTINCT ON (venue, venue_symbol, granularity, candle_start) *
    FROM (FROM candle_fact_full_refresh UNION ALL BY NAME FROM restated)
    ORDER BY _loaded_at DESC, _batch_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST
), settled AS (
    SELECT *
    FROM fact
    QUALIFY candle_start < max(candle_start) OVER (PARTITION BY venue, venue_symbol, granularity)
)
SELECT asset_pair, granularity, candle_start, count(*) AS venue_count,
    min(close) AS min_close, max(close) AS max_close,
    sum(close)::VARCHAR::DOUBLE / count(close) AS mean_close, max_close - min_close AS spread_abs,
    if(mean_close > 0, spread_abs::VARCHAR::DOUBLE / mean_close * 10000, NULL) AS spread_bps,
    sum(volume) AS total_volume
FROM settled
GROUP BY asset_pair, granularity, candle_start
HAVING venue_count >= 2
