SELECT ticker, company_name,
       round(((latest - base) / base * 100)::DECIMAL(38, 8), 2)::DOUBLE AS return_30d_pct,
       rank() OVER (ORDER BY (latest - base) / base DESC NULLS FIRST) AS rank_best
FROM (
    SELECT ticker, company_name, arg_max(close, date) AS latest,
           arg_max(close, date) FILTER (date <= '2025-07-01') AS base
    FROM listed_bars
    GROUP BY ALL
    HAVING max(date) = (SELECT max(date) FROM bars)
)
