SELECT ticker, period_days, count(daily_return) AS return_count, avg(daily_return) * 100 AS avg_return_pct,
       CASE WHEN min(daily_return) < max(daily_return) THEN avg(daily_return) / stddev_samp(daily_return) END AS sharpe,
       min((close - period_peak) / period_peak * 100) AS max_drawdown_pct
FROM (
    SELECT *, max(close) OVER (PARTITION BY ticker, period_days ORDER BY date) AS period_peak
    FROM (SELECT *, unnest([30, 90, 180]) AS period_days FROM listed_bars)
    WHERE date > DATE '2025-07-31' - period_days AND date <= '2025-07-31'
)
GROUP BY ALL
