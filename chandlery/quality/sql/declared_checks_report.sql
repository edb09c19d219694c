-- uses: venue_dislocation
WITH staging AS (
    SELECT 'stage_' || venue AS relation, 0 AS "not_null:venue",
        count(_batch_id) - count(COLUMNS(
            '^(venue_symbol|granularity|candle_start|open|high|low|close|volume)$'
        )) AS 'not_null:\1',
        count(*) FILTER (copy = 2) AS "unique",
        count(*) FILTER (high < low) AS high_low,
        count(*) FILTER (high < open OR high < close) AS high_body,
        count(*) FILTER (low > open OR low > close) AS low_body,
        count(*) FILTER (volume < 0) AS volume_sign
    FROM (VALUES ('bramble'), ('cinder'), ('kestrel')) venues (venue)
    LEFT JOIN (
        SELECT *,
            row_number() OVER (PARTITION BY venue, venue_symbol, granularity, candle_start) AS copy
        FROM staged_candles
    ) USING (venue)
    GROUP BY venue
), unified AS (
    SELECT 'unify_venue_candles' AS relation,
        count(*) - count(COLUMNS('^(venue|asset_pair|candle_start|close)$')) AS 'not_null:\1',
        count(*) FILTER (copy = 2) AS "unique"
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY venue, venue_symbol, granularity, candle_start) AS copy
        FROM unify_venue_candles
    )
), fact AS (
    SELECT 'candle_fact_full_refresh' AS relation,
        count(*) - count(COLUMNS('^(ohlc_key|venue|asset_pair|quote_asset|candle_start|close)$'))
            AS 'not_null:\1',
        count(*) FILTER (copy = 2) AS "unique",
        count(*) FILTER (high < low) AS high_low,
        count(*) FILTER (high < open OR high < close) AS high_body,
        count(*) FILTER (low > open OR low > close) AS low_body
    FROM (SELECT *, row_number() OVER (PARTITION BY ohlc_key) AS copy FROM candle_fact_full_refresh)
), spreads AS (
    SELECT 'venue_dislocation' AS relation,
        count(*) - count(COLUMNS('^(candle_start|venue_count|spread_abs|spread_bps)$'))
            AS 'not_null:\1',
        count(*) FILTER (copy = 2) AS "unique",
        count(*) FILTER (spread_abs < 0) AS spread_sign,
        count(*) FILTER (max_close < min_close) AS close_order,
        count(*) FILTER (venue_count <= 1) AS several_venues
    FROM (
        SELECT *, row_number() OVER (PARTITION BY asset_pair, granularity, candle_start) AS copy
        FROM venue_dislocation
    )
), symbols AS (
    SELECT 'pair_map' AS relation,
        count(*) - count(COLUMNS('^(venue|venue_symbol|asset_pair|quote_asset)$')) AS 'not_null:\1',
        count(*) FILTER (copy = 2) AS "unique"
    FROM (SELECT *, row_number() OVER (PARTITION BY venue, venue_symbol) AS copy FROM pair_map)
), counts AS (
    FROM staging UNION ALL BY NAME FROM unified UNION ALL BY NAME FROM fact
    UNION ALL BY NAME FROM spreads UNION ALL BY NAME FROM symbols
)
SELECT relation, check_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (relation)) INTO NAME check_name VALUE failures)
