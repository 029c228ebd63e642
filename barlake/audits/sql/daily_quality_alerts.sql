SELECT date, count(*) AS bar_count, count(*) FILTER (status <> 'valid') AS invalid_count,
       invalid_count / bar_count AS invalid_share, invalid_count * 10 > bar_count AS alert
FROM history
GROUP BY date
