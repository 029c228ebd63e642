WITH periods AS (
    SELECT *, date > DATE '2025-07-31' - period_days AS inside,
           max(close) FILTER (inside) OVER (PARTITION BY ticker, period_days ORDER BY date) AS period_peak
    FROM (SELECT *, unnest([30, 90, 180]) AS period_days FROM listed_bars)
)
SELECT period_days, ticker, company_name, sector,
       round(((latest - base) / base * 100)::DECIMAL(38, 8), 2)::DOUBLE AS return_pct,
       round(deepest::DECIMAL(38, 8), 2)::DOUBLE AS max_drawdown_pct,
       rank() OVER (PARTITION BY period_days ORDER BY (latest - base) / base DESC NULLS FIRST) AS period_rank
FROM (
    SELECT period_days, ticker, company_name, sector, arg_max(close, date) AS latest,
           arg_max(close, date) FILTER (NOT inside) AS base, min((close - period_peak) / period_peak * 100) AS deepest
    FROM periods
    GROUP BY ALL
    HAVING max(date) = (SELECT max(date) FROM bars)
)
