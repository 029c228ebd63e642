SELECT *, rank() OVER (ORDER BY volatility_30d DESC NULLS LAST) AS volatility_rank
FROM (
    SELECT ticker, sector, date,
           round((stddev_samp(close) OVER (past ROWS 29 PRECEDING))::DECIMAL(38, 8), 2)::DOUBLE AS volatility_30d,
           round((stddev_samp(close) OVER (past ROWS 89 PRECEDING))::DECIMAL(38, 8), 2)::DOUBLE AS volatility_90d,
           round((stddev_samp(close) OVER (past ROWS 179 PRECEDING))::DECIMAL(38, 8), 2)::DOUBLE AS volatility_180d
    FROM listed_bars
    WINDOW past AS (PARTITION BY ticker ORDER BY date)
    QUALIFY lead(date) OVER past IS NULL
)
