WITH grid AS (
    SELECT ticker, date
    FROM (SELECT ticker, min(date) AS since, max(date) AS until FROM bars GROUP BY ticker)
    JOIN (SELECT DISTINCT date FROM history) ON date BETWEEN since AND until
)
SELECT grid.ticker, grid.date, close, bars.date AS source_date, bars.date < grid.date AS filled
FROM grid ASOF JOIN bars ON grid.ticker = bars.ticker AND grid.date >= bars.date
