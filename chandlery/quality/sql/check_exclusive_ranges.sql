SELECT *, lead(lower_bound) OVER (
    PARTITION BY _venue_symbol, _granularity ORDER BY lower_bound NULLS LAST, upper_bound NULLS LAST
) AS next_lower_bound
FROM (
    SELECT DISTINCT _venue_symbol, _granularity, open_time AS lower_bound, close_time AS upper_bound
    FROM bramble_ohlc
)
QUALIFY lower_bound IS NULL OR upper_bound IS NULL OR lower_bound >= upper_bound
    OR upper_bound > next_lower_bound
