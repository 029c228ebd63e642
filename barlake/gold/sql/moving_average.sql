SELECT date, ticker, company_name, close,
       round(mean_30::DECIMAL(38, 8), 2)::DOUBLE AS ma_30d,
       round(mean_90::DECIMAL(38, 8), 2)::DOUBLE AS ma_90d
FROM listed_bars
