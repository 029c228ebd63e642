WITH in_period AS (
    SELECT period_days, ticker, daily_return, close, repaired,
           max(close) OVER (PARTITION BY period_days, ticker ORDER BY date) AS period_peak
    FROM repaired_bars JOIN dim_ticker USING (ticker), (VALUES (30), (90), (180)) periods(period_days)
    WHERE date > DATE '2025-07-31' - period_days AND date <= DATE '2025-07-31'
),
per_ticker AS (
    SELECT period_days, avg(daily_return) * 100 AS mean_pct,
           CASE WHEN min(daily_return) < max(daily_return) THEN avg(daily_return) / stddev(daily_return) END AS sharpe,
           min((close - period_peak) / period_peak * 100) AS deepest_pct, count(*) FILTER (repaired) AS repairs
    FROM in_period
    GROUP BY period_days, ticker
)
SELECT period_days, count(*) AS ticker_count, avg(mean_pct) AS avg_return_pct, avg(sharpe) AS avg_sharpe,
       min(deepest_pct) AS max_drawdown_pct, sum(repairs)::BIGINT AS repaired_bars
FROM per_ticker
GROUP BY period_days
