-- uses: raw_rows
SELECT *, CASE
    WHEN epoch IS NULL OR epoch < 0 OR epoch >= 253402300800 * ticks_per_second THEN 'epoch'
    ELSE ['open', 'high', 'low', 'close', 'volume'][first_bad]
END AS bad_field
FROM (
    SELECT *, list_position([
        amount IS NOT NULL AND (
            NOT regexp_full_match(amount, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            OR try_cast(amount AS DECIMAL(38, 18)) IS NULL
        )
        FOR amount IN [open, high, low, close, volume]
    ], true) AS first_bad
    FROM raw_rows
)
