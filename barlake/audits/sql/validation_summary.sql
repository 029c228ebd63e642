SELECT status, count(*) AS bar_count, count(DISTINCT ticker) AS ticker_count,
       count(*) / (SELECT count(*) FROM history) AS share
FROM history
GROUP BY status
