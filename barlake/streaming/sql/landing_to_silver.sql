SELECT date, ticker, open, high, low, close, volume, fetch_id, status
FROM staged
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) = 1
