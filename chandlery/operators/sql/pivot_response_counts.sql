SELECT venue, venue_symbol,
    count(*) FILTER (http_status = 200) AS status_200,
    count(*) FILTER (http_status = 404) AS status_404,
    count(*) FILTER (http_status = 429) AS status_429,
    count(*) FILTER (http_status >= 400) AS from_400,
    count(*) FILTER (http_status >= 500) AS from_500,
    count(DISTINCT batch_id) FILTER (http_status >= 400) AS batches_from_400
FROM payloads
GROUP BY ALL
