SELECT ticker, date, close, max(close) OVER whole AS high_52w, min(close) OVER whole AS low_52w,
       coalesce(close > max(close) OVER earlier, false) AS new_high,
       coalesce(close < min(close) OVER earlier, false) AS new_low
FROM bars
WINDOW whole AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING),
       earlier AS (
           PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       )
