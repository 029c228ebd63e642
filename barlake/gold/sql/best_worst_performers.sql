SELECT ticker, company_name, sector,
       round(latest::DECIMAL(38, 8), 2)::DOUBLE AS latest_close,
       round(base_30::DECIMAL(38, 8), 2)::DOUBLE AS close_30d,
       round(base_90::DECIMAL(38, 8), 2)::DOUBLE AS close_90d,
       round(base_180::DECIMAL(38, 8), 2)::DOUBLE AS close_180d,
       round(((latest - base_30) / base_30 * 100)::DECIMAL(38, 8), 2)::DOUBLE AS return_30d_pct,
       round(((latest - base_90) / base_90 * 100)::DECIMAL(38, 8), 2)::DOUBLE AS return_90d_pct,
       round(((latest - base_180) / base_180 * 100)::DECIMAL(38, 8), 2)::DOUBLE AS return_180d_pct,
       rank() OVER (ORDER BY (latest - base_30) / base_30 DESC NULLS FIRST) AS rank_best
FROM (
    SELECT ticker, company_name, sector, arg_max(close, date) AS latest,
           arg_max(close, date) FILTER (date <= '2025-07-01') AS base_30,
           arg_max(close, date) FILTER (date <= '2025-05-02') AS base_90,
           arg_max(close, date) FILTER (date <= '2025-02-01') AS base_180
    FROM listed_bars
    GROUP BY ALL
    HAVING max(date) = (SELECT max(date) FROM bars)
)
