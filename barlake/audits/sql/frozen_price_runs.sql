SELECT ticker, min(date) AS first_date, max(date) AS last_date, close, count(*) AS bar_count
FROM (SELECT *, bar_number - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run FROM bars)
GROUP BY ticker, close, run
HAVING count(*) >= 5
