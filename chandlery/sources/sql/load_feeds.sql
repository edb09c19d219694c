-- uses: judged_payloads
SELECT payload_id, batch_id, venue, status, if(status = 'ok', len(candles), 0) AS rows_landed
FROM judged_payloads
