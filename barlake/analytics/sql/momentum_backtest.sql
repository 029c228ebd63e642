WITH ranking_dates AS (
    SELECT max(date) AS date, lead(max(date)) OVER (ORDER BY max(date)) AS next_date
    FROM bars GROUP BY date_trunc('month', date)
),
ranked AS (
    SELECT own.ticker, own.date, own.next_date, own.close,
           (own.close - base.close) / base.close AS gain,
           5 * (row_number() OVER (PARTITION BY own.date ORDER BY gain DESC, own.ticker) - 1)
           // count(*) OVER (PARTITION BY own.date) + 1 AS quintile
    FROM (SELECT * FROM bars JOIN ranking_dates USING (date)) own
    ASOF JOIN bars base ON own.ticker = base.ticker AND own.date - INTERVAL 30 DAY >= base.date
),
outcomes AS (
    SELECT own.*, (later.close - own.close) / own.close * 100 AS outcome,
           (own.ticker, own.next_date, own.quintile) IN (SELECT (ticker, date, quintile) FROM ranked) AS stays
    FROM (SELECT * FROM ranked WHERE next_date IS NOT NULL) own
    ASOF JOIN bars later ON own.ticker = later.ticker AND own.next_date >= later.date
)
SELECT date AS ranking_date, quintile::INT AS quintile, count(*) AS ticker_count, median(outcome) AS median_return_pct,
       avg(least(greatest(outcome, -50), 50)) AS mean_return_pct, avg(stays::INT) AS stay_share
FROM outcomes
GROUP BY ALL
