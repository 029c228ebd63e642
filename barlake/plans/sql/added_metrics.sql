SELECT date, ticker,
       round((daily_return * 100)::DECIMAL(38, 8), 2)::DOUBLE AS daily_return_pct,
       round(mean_90::DECIMAL(38, 8), 2)::DOUBLE AS ma_90d,
       round(((close - first_close) / first_close * 100)::DECIMAL(38, 8), 2)::DOUBLE AS cumulative_return_pct,
       round(((close - peak) / peak * 100)::DECIMAL(38, 8), 2)::DOUBLE AS drawdown_pct
FROM bars
WHERE date >= '2025-07-01'
