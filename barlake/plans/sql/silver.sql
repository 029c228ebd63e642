SELECT * EXCLUDE (status), TIMESTAMP '2025-07-31 22:00:00' AS load_date, status FROM history
