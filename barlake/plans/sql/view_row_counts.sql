SELECT unnest(['gold_daily_returns', 'gold_moving_average', 'gold_cumulative_returns', 'gold_volatility',
               'gold_drawdown', 'gold_volume_vs_price']) AS view_name,
       count(*) AS row_count
FROM listed_bars
UNION ALL SELECT 'gold_performance_summary', count(DISTINCT ticker) FROM listed_bars
UNION ALL SELECT 'gold_monthly_volume', count(DISTINCT (ticker, date_trunc('month', date))) FROM listed_bars
UNION ALL SELECT 'gold_sector_comparison', count(DISTINCT (sector, date)) FROM listed_bars WHERE sector IS NOT NULL
UNION ALL SELECT 'gold_best_worst_performers', count(*) FROM listed_bars WHERE date = (SELECT max(date) FROM bars)
UNION ALL SELECT 'gold_correlation', NULL
