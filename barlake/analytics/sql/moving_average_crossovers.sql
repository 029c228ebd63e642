SELECT *
FROM (
    SELECT ticker, date,
           round(mean_30::DECIMAL(38, 8), 2)::DOUBLE AS ma_30d,
           round(mean_90::DECIMAL(38, 8), 2)::DOUBLE AS ma_90d,
           if(ma_30d > ma_90d, 'up', 'down') AS direction
    FROM bars
    WHERE bar_number >= 90 AND ma_30d <> ma_90d
)
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
