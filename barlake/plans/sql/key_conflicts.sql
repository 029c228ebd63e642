SELECT ticker, date, count(*) AS batch_rows, count(history.status) > 0 AS already_stored
FROM staged LEFT JOIN history USING (ticker, date)
GROUP BY ticker, date
HAVING batch_rows > 1 OR already_stored
