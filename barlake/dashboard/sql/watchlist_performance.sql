SELECT watchlist_id, date, count(*) AS ticker_count, count(*) FILTER (repaired) AS repaired_bars,
       avg(daily_return) AS mean_return,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY watchlist_id ORDER BY date) AS index_level
FROM (SELECT DISTINCT * FROM watchlist_members) JOIN repaired_bars USING (ticker)
WHERE daily_return IS NOT NULL
GROUP BY watchlist_id, date
