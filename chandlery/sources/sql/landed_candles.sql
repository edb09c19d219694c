-- uses: judged_payloads
SELECT venue, unnest(candles) AS c, venue_symbol AS _venue_symbol, granularity AS _granularity,
    fetched_at AS _loaded_at, batch_id AS _batch_id
FROM judged_payloads
WHERE status = 'ok'
