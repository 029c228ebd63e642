SELECT * EXCLUDE (status),
       if(date < '2025-06-30', TIMESTAMP '2025-07-01 22:00:00', TIMESTAMP '2025-07-31 22:00:00') AS load_date,
       status
FROM history
