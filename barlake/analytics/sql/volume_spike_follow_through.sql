SELECT sector, if(is_spike, 'high_volume', 'normal_volume') AS volume_signal, count(*) AS bar_count,
       avg((gain > 0)::INT) AS up_share, avg(gain) AS avg_move_pct, median(gain) AS median_move_pct
FROM (
    SELECT *, (lead(close, 5) OVER (PARTITION BY ticker ORDER BY date) - close) / close * 100 AS gain FROM listed_bars
)
WHERE gain IS NOT NULL
GROUP BY ALL
