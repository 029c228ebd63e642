SELECT date, if(daily_return_pct > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return_pct) DESC, ticker))::INT AS place,
       ticker, company_name, daily_return_pct
FROM (SELECT *, round((daily_return * 100)::DECIMAL(38, 8), 2)::DOUBLE AS daily_return_pct FROM listed_bars)
WHERE daily_return_pct <> 0
QUALIFY place <= 5
