SELECT 'landing' AS layer, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count, max(date) AS latest_date
FROM newly_fetched
UNION ALL
SELECT 'bronze', count(*), count(DISTINCT ticker), max(date)
FROM (SELECT ticker, date FROM bronze_prices UNION ALL SELECT ticker, date FROM newly_fetched)
UNION ALL
SELECT 'silver', count(*), count(DISTINCT ticker), max(date)
FROM (SELECT ticker, date FROM bronze_prices UNION SELECT ticker, date FROM newly_fetched)
UNION ALL
SELECT 'dimension', count(*), count(*), NULL FROM updated_companies
