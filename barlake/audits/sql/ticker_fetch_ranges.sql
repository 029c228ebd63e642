SELECT ticker, max(date) AS last_date, coalesce(last_date + INTERVAL 1 DAY, TIMESTAMP '2023-08-01') AS start_date,
       TIMESTAMP '2025-07-30' AS end_date, start_date < end_date AS needs_fetch
FROM (SELECT DISTINCT ticker FROM watchlist_members) LEFT JOIN history USING (ticker)
GROUP BY ticker
