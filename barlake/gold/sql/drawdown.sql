SELECT date, ticker, company_name, close, peak AS peak_price,
       round(((close - peak) / peak * 100)::DECIMAL(38, 8), 2)::DOUBLE AS drawdown_pct
FROM listed_bars
