-- uses: payload_candles
SELECT *, CASE
    WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
    WHEN candles IS NULL THEN 'bad_body'
    WHEN len([c FOR c IN candles IF len(c) <> expected_width]) > 0 THEN 'bad_width'
    WHEN len([f FOR f IN integers IF f IS NOT NULL AND try_cast(f AS BIGINT) IS NULL]) > 0
        OR list_count(decimals) > list_count([try_cast(f AS DECIMAL(38, 18)) FOR f IN decimals])
        THEN 'bad_value'
    ELSE 'ok'
END AS status
FROM (
    SELECT *,
        flatten([
            CASE venue
                WHEN 'bramble' THEN [c[1], c[7], c[9]] WHEN 'kestrel' THEN [c[1], c[8]] ELSE [c[1]]
            END
            FOR c IN candles
        ]) AS integers,
        flatten([c[2:6] FOR c IN candles IF venue = 'cinder']) AS decimals
    FROM payload_candles
)
