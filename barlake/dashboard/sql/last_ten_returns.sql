SELECT ticker, date, round((daily_return * 100)::DECIMAL(38, 8), 2)::DOUBLE AS daily_return_pct
FROM listed_bars
WHERE ticker = 'ZORVAQ'
QUALIFY bar_number > count(*) OVER () - 10
