WITH corrected AS (
    SELECT * FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM staged)
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1
),
figures AS (
    SELECT stage, ticker, date,
           [round(figure::DECIMAL(38, 8), 2)::DOUBLE FOR figure IN unrounded] AS rounded
    FROM (
        SELECT *, [(close - lag(close) OVER past) / lag(close) OVER past * 100,
                   avg(close) OVER (past ROWS 89 PRECEDING),
                   (close - first(close) OVER past) / first(close) OVER past * 100,
                   (close - max(close) OVER past) / max(close) OVER past * 100] AS unrounded
        FROM (SELECT 'old' AS stage, * FROM history UNION ALL BY NAME SELECT 'new' AS stage, * FROM corrected)
        WHERE status = 'valid'
        WINDOW past AS (PARTITION BY stage, ticker ORDER BY date)
    )
)
SELECT ticker, date,
       CASE WHEN o.stage IS NULL THEN 'insert' WHEN n.stage IS NULL THEN 'delete' ELSE 'update' END AS action,
       n.rounded[1] AS daily_return_pct, n.rounded[2] AS ma_90d, n.rounded[3] AS cumulative_return_pct,
       n.rounded[4] AS drawdown_pct
FROM (SELECT * FROM figures WHERE stage = 'new') n FULL JOIN (SELECT * FROM figures WHERE stage = 'old') o
USING (ticker, date)
WHERE n.rounded IS DISTINCT FROM o.rounded
