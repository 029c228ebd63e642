SELECT date, ticker, open, high, low, close, volume, TIMESTAMP '2025-08-20 22:00' AS load_date, status
FROM staged ANTI JOIN bronze_prices USING (ticker, date)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) = 1
