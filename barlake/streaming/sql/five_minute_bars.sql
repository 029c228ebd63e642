SELECT ticker, time_bucket(INTERVAL 5 MINUTES, traded_at) AS bar_start,
       first(price ORDER BY traded_at, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, tick_id) AS close, sum(shares)::BIGINT AS volume, count(*) AS tick_count,
       sum(price * shares) / sum(shares) AS vwap
FROM ticks
GROUP BY ALL
