-- uses: candle_fact_full_refresh
SELECT asset_pair, granularity, candle_start,
    max(close) FILTER (venue = 'bramble') AS close_bramble,
    max(close) FILTER (venue = 'cinder') AS close_cinder,
    max(close) FILTER (venue = 'kestrel') AS close_kestrel
FROM candle_fact_full_refresh
GROUP BY ALL
