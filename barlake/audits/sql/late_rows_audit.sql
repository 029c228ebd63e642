SELECT ticker, count(DISTINCT date) AS lost_bars, min(date) AS first_date, max(date) AS last_date,
       ticker NOT IN (SELECT ticker FROM history) AS new_ticker
FROM staged ANTI JOIN history USING (ticker, date)
WHERE date <= (SELECT last_stored FROM mark)
GROUP BY ticker
