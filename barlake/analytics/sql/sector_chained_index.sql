SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM (
    SELECT sector, date, count(*) AS ticker_count, count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners, avg(daily_return) AS mean_return
    FROM listed_bars
    WHERE sector IS NOT NULL AND bar_number > 1
    GROUP BY ALL
)
