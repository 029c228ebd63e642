SELECT fetch_id, ticker, count(*) AS day_count
FROM validated
WHERE origin = 'fetched'
GROUP BY fetch_id, ticker
HAVING count(close) = 0
