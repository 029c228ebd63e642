SELECT month, currency, ['industry', 'sector', 'currency'][1 + grouping(sector) + grouping(industry)] AS level,
       sector, industry, count(DISTINCT ticker) AS ticker_count, count(*) AS bar_count, sum(close * volume) AS turnover
FROM (SELECT *, date_trunc('month', date)::TIMESTAMP AS month FROM listed_bars)
GROUP BY month, currency, ROLLUP (sector, industry)
