-- Each response's candles as lists of text; null if the body lacks its venue's shape.
WITH valid AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM payloads
), unwrapped AS (
    SELECT *, CASE venue
        WHEN 'bramble' THEN document::JSON
        -- Quoting keeps cinder's numbers from passing through a double.
        WHEN 'cinder' THEN regexp_replace(document, '(-?[0-9][0-9.eE+-]*)', '"\1"', 'g')::JSON
        WHEN 'kestrel' THEN CASE WHEN json_type(document, '$.result') = 'OBJECT' THEN coalesce(
            json_extract(document, '$.result.*')[
                list_position([name <> 'last' FOR name IN json_keys(document, '$.result')], true)
            ],
            '[]'::JSON
        ) END
    END AS candle_array
    FROM valid
)
SELECT * EXCLUDE (document, candle_array),
    CASE venue WHEN 'bramble' THEN 12 WHEN 'cinder' THEN 6 WHEN 'kestrel' THEN 8 END
        AS expected_width,
    CASE WHEN json_type(candle_array) = 'ARRAY'
        AND len([kind FOR kind IN json_type(candle_array, '$[*]') IF kind <> 'ARRAY']) = 0
        THEN [json_extract_string(c, '$[*]') FOR c IN json_extract(candle_array, '$[*]')]
    END AS candles
FROM unwrapped
