SELECT fetched_at::DATE::TIMESTAMP AS run_day, status, count(DISTINCT (fetch_id, ticker, date)) AS row_count
FROM staged
GROUP BY ALL
