SELECT ticker, date, close, peak AS peak_price,
       round(((close - peak) / peak * 100)::DECIMAL(38, 8), 2)::DOUBLE AS drawdown_pct,
       round(((close - first_close) / first_close * 100)::DECIMAL(38, 8), 2)::DOUBLE AS cumulative_return_pct
FROM bars
QUALIFY date = max(date) OVER (PARTITION BY ticker)
