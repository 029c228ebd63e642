WITH spans AS (SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS since, date AS until FROM bars),
missed AS (
    SELECT * FROM spans JOIN (SELECT DISTINCT date FROM history) ON date > since AND date < until
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days, count(status) AS invalid_days
FROM missed LEFT JOIN history USING (ticker, date)
GROUP BY ticker, since
