WITH peaks AS (
    SELECT ticker, date AS peak_date, close AS peak_price,
           lead(date) OVER (PARTITION BY ticker ORDER BY date) AS recovery_date
    FROM bars
    WHERE close = peak
)
SELECT bars.ticker, peak_date, peak_price, first(date ORDER BY close, date) AS trough_date,
       (min(close) - peak_price) / peak_price * 100 AS depth_pct, count(*) AS bars_under_water, recovery_date
FROM bars ASOF JOIN peaks ON bars.ticker = peaks.ticker AND date > peak_date
WHERE close < peak
GROUP BY bars.ticker, peak_date, peak_price, recovery_date
