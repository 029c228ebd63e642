WITH names AS (
    SELECT unnest(['ZORVAQ', 'QUELMY', 'VYXANO', 'KRUNEQ', 'ZELPHU', 'OQARON', 'BRYVOQ', 'XANTUV', 'WULMOQ']) AS ticker
),
cells AS (
    SELECT a.ticker, lower(b.ticker) AS other, if(a.ticker = b.ticker, 1, correlation) AS cell
    FROM names a JOIN names b ON true LEFT JOIN correlations ON ticker_a = a.ticker AND ticker_b = b.ticker
)
SELECT *
FROM cells PIVOT (
    max(cell) FOR other IN ('zorvaq', 'quelmy', 'vyxano', 'kruneq', 'zelphu', 'oqaron', 'bryvoq', 'xantuv', 'wulmoq')
)
