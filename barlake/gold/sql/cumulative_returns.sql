SELECT date, ticker, company_name, sector, close,
       round(((close - first_close) / first_close * 100)::DECIMAL(38, 8), 2)::DOUBLE AS cumulative_return_pct
FROM listed_bars
