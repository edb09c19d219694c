SELECT body, count(*) AS row_count
FROM payloads
WHERE body IS NOT NULL
GROUP BY body
HAVING row_count > 1
