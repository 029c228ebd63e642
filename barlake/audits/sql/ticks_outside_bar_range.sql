SELECT ticker, date, count(*) AS tick_count,
       count(*) FILTER (price > high) AS above_high, count(*) FILTER (price < low) AS below_low
FROM ticks JOIN bars USING (ticker, date)
GROUP BY ALL
