SELECT date_trunc('month', date)::TIMESTAMP AS month, ticker, company_name, sector,
       ((2 * sum(volume) + count(volume)) // (2 * count(volume)))::BIGINT AS avg_daily_volume,
       sum(volume)::BIGINT AS total_volume
FROM listed_bars
GROUP BY ALL
