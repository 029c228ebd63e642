SELECT ticker, date, prev_close, close, next_close, close / prev_close AS ratio,
       CASE WHEN next_close IS NULL THEN 'unconfirmed'
            WHEN next_close / prev_close BETWEEN 0.55 AND 1.8 THEN 'spike'
            ELSE 'shift' END AS kind
FROM (SELECT *, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS next_close FROM bars)
WHERE ratio > 1.8 OR ratio < 0.55
