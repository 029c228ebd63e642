WITH versions AS (
    SELECT *, fetched_at::DATE::TIMESTAMP AS run_day, [open, high, low, close, volume]::VARCHAR AS content
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY run_day, ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
compared AS (
    SELECT run_day, content, lag(content) OVER (PARTITION BY ticker, date ORDER BY run_day) AS earlier FROM versions
)
SELECT run_day, count(*) AS bar_count, count(earlier) AS refetched_count,
       count(*) FILTER (content != earlier) AS revised_count,
       revised_count / nullif(refetched_count, 0) AS revised_share
FROM compared
GROUP BY run_day
