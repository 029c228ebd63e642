SELECT date, ticker, open, high, low, close, volume
FROM staged ANTI JOIN history USING (ticker, date)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) = 1
