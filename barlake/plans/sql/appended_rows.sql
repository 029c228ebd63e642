SELECT date, ticker, open, high, low, close, volume
FROM staged
WHERE coalesce(date > (SELECT last_stored FROM mark), true)
