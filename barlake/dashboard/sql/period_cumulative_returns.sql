SELECT period_days, ticker, date, close,
       round(((close - base) / base * 100)::DECIMAL(38, 8), 2)::DOUBLE AS cumulative_return_pct
FROM (
    SELECT period_days, ticker, date, close,
           first(coalesce(prev_close, close)) OVER (PARTITION BY period_days, ticker ORDER BY date) AS base
    FROM listed_bars, (VALUES (30), (90), (180)) periods(period_days)
    WHERE date > DATE '2025-07-31' - period_days AND date <= DATE '2025-07-31'
)
