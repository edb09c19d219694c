-- uses: raw_rows
SELECT venue, venue_symbol, count(*) AS row_count
FROM raw_rows ANTI JOIN pair_map USING (venue, venue_symbol)
GROUP BY ALL
