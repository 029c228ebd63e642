SELECT ticker, ticker IN (SELECT ticker FROM dim_ticker) AS in_dimension,
       coalesce(stored, 0) AS stored_rows, coalesce(valid, 0) AS valid_bars, first_date, last_date,
       CASE WHEN last_date IS NULL THEN 'no_bars'
            WHEN last_date = (SELECT max(date) FROM bars) THEN 'current'
            ELSE 'stale' END AS state
FROM (SELECT ticker FROM bronze_prices UNION SELECT ticker FROM dim_ticker)
LEFT JOIN (SELECT ticker, count(*) AS stored FROM bronze_prices GROUP BY ticker) USING (ticker)
LEFT JOIN (
    SELECT ticker, count(*) AS valid, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker
) USING (ticker)
