SELECT * EXCLUDE (status), TIMESTAMP '2025-08-20 22:00:00' AS load_date, status
FROM fetched
WHERE date >= '2023-08-21'
