SELECT ticker, date, close,
       list_reduce(closes, lambda e, c: e + 2 / 31 * (c - e)) AS ema_30,
       list_reduce(closes, lambda e, c: e + 2 / 91 * (c - e)) AS ema_90
FROM (SELECT ticker, date, close, list(close) OVER (PARTITION BY ticker ORDER BY date) AS closes FROM bars)
