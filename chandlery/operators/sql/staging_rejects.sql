-- uses: judged_rows
SELECT venue, venue_symbol, granularity, epoch, bad_field,
    CASE WHEN bad_field <> 'epoch' THEN [open, high, low, close, volume][first_bad] END AS bad_text,
    _loaded_at, _batch_id
FROM judged_rows
WHERE bad_field IS NOT NULL
