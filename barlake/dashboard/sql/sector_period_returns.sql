SELECT sector,
       round(((latest - one) / one * 100)::DECIMAL(38, 8), 2)::DOUBLE AS one_month_return_pct,
       round(((latest - three) / three * 100)::DECIMAL(38, 8), 2)::DOUBLE AS three_month_return_pct,
       round(((latest - ytd) / ytd * 100)::DECIMAL(38, 8), 2)::DOUBLE AS ytd_return_pct
FROM (
    SELECT sector, arg_max(level, date) AS latest,
           arg_min(level, date) FILTER (date >= '2025-06-30') AS one,
           arg_min(level, date) FILTER (date >= '2025-04-30') AS three,
           arg_min(level, date) FILTER (date >= '2025-01-01') AS ytd
    FROM (SELECT sector, date, avg(close) AS level FROM listed_bars WHERE sector IS NOT NULL GROUP BY ALL)
    GROUP BY sector
)
