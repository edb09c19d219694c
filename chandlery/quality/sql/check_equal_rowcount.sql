-- uses: candle_fact_full_refresh
SELECT asset_pair, sum(1) FILTER (venue = 'bramble')::BIGINT AS count_a,
    sum(1) FILTER (venue = 'kestrel')::BIGINT AS count_b, abs(count_a - count_b) AS diff_count,
    abs(coalesce(count_a, 0) - coalesce(count_b, 0)) AS strict_diff
FROM candle_fact_full_refresh
WHERE granularity = '1h' AND venue IN ('bramble', 'kestrel')
GROUP BY asset_pair
