WITH latest AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT date, ticker, n.open, n.high, n.low, n.close, n.volume,
       if(o.status IS NULL, 'insert', 'update') AS action, o.close AS old_close
FROM latest n LEFT JOIN history o USING (ticker, date)
WHERE o.status IS NULL
   OR (n.open, n.high, n.low, n.close, n.volume) IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.volume)
