SELECT date, ticker, company_name, sector, close, prev_close,
       round((daily_return * 100)::DECIMAL(38, 8), 2)::DOUBLE AS daily_return_pct
FROM listed_bars
