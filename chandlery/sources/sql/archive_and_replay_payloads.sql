-- uses: payload_candles
SELECT venue, venue_symbol, granularity, body, len(candles) AS candle_count
FROM payload_candles
WHERE http_status BETWEEN 200 AND 299 AND json_valid(body)
QUALIFY row_number() OVER (
    PARTITION BY venue, venue_symbol, granularity ORDER BY fetched_at DESC, payload_id DESC
) = 1
