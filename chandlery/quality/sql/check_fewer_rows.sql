-- uses: candle_fact_full_refresh
SELECT asset_pair, sum(1) FILTER (venue = 'cinder')::BIGINT AS count_a,
    sum(1) FILTER (venue = 'kestrel')::BIGINT AS count_b,
    if(count_a >= count_b, greatest(count_a - count_b, 1), 0) AS row_count_delta
FROM candle_fact_full_refresh
WHERE granularity = '1h' AND venue IN ('cinder', 'kestrel')
GROUP BY asset_pair
