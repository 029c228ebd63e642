WITH batches AS (
    SELECT *, fetched_at::DATE::TIMESTAMP AS run_day
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY run_day, ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
runs AS (
    SELECT run_day,
           greatest((SELECT last_stored FROM mark),
                    max(max(date)) OVER (ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS old_mark
    FROM batches
    GROUP BY run_day
)
SELECT run_day, count(*) AS batch_rows,
       count(*) FILTER (coalesce(date > old_mark, true)) AS appended_rows,
       count(*) FILTER (coalesce(date > old_mark, true) AND status = 'valid') AS valid_rows,
       greatest(max(old_mark), max(date)) AS mark
FROM batches JOIN runs USING (run_day)
GROUP BY run_day
