-- uses: judged_payloads
SELECT payload_id, venue, (min(place) - 1)::INTEGER AS row_index,
    arg_min(width, place)::INTEGER AS found_width, expected_width, count(*) AS bad_rows
FROM (
    SELECT payload_id, venue, expected_width, len(unnest(candles)) AS width,
        generate_subscripts(candles, 1) AS place
    FROM judged_payloads
    WHERE status = 'bad_width'
)
WHERE width <> expected_width
GROUP BY payload_id, venue, expected_width
