SELECT payload_id, lag(payload_id) OVER (ORDER BY payload_id) AS previous_id
FROM payloads
QUALIFY payload_id <> previous_id + 1
