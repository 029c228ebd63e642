SELECT *, (close - lag(close) OVER past) / lag(close) OVER past * 100 AS return_pct
FROM (
    SELECT ticker, date_trunc('month', date)::TIMESTAMP AS month, arg_min(open, date) AS open, max(high) AS high,
           min(low) AS low, arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
    FROM bars
    GROUP BY ALL
)
WINDOW past AS (PARTITION BY ticker ORDER BY month)
