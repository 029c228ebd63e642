SELECT ticker, date, daily_return, var_return, daily_return < var_return AS breach, count(*) OVER past AS tested_bars,
       avg((daily_return < var_return)::INT) OVER past AS breach_rate
FROM (
    SELECT *, list_sort(list(daily_return) OVER earlier)[3] AS var_return
    FROM daily_returns
    WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 250
)
WINDOW past AS (PARTITION BY ticker ORDER BY date)
