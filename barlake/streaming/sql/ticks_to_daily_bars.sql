SELECT date, ticker, first(price ORDER BY traded_at, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, tick_id) AS close, sum(shares)::BIGINT AS volume
FROM ticks
WHERE date < '2025-07-31'
GROUP BY ALL
