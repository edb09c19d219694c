-- uses: judged_payloads
SELECT venue, date_trunc('hour', fetched_at) AS window_start, count(*) AS payload_count,
    count(*) FILTER (status = 'http_error') AS http_errors,
    count(*) FILTER (status IN ('bad_body', 'bad_width', 'bad_value')) AS bad_payloads,
    sum(if(status = 'ok', len(candles), 0))::BIGINT AS rows_landed
FROM judged_payloads
GROUP BY ALL
