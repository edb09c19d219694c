-- uses: candle_fact_full_refresh, candle_fact_incremental
SELECT * FROM candle_fact_full_refresh
WHERE candle_start >= '2026-03-03' AND candle_start < '2026-03-05'
UNION ALL
SELECT * FROM candle_fact_incremental
WHERE candle_start < '2026-03-03' OR candle_start >= '2026-03-05'
