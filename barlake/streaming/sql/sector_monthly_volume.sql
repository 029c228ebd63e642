SELECT date_trunc('month', date)::TIMESTAMP AS month, sector, count(*) AS bar_count,
       sum(volume)::BIGINT AS total_volume,
       ((2 * sum(volume) + count(volume)) // (2 * count(volume)))::BIGINT AS avg_daily_volume
FROM listed_bars
GROUP BY ALL
