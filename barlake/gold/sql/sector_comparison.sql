SELECT date, sector,
       round(level::DECIMAL(38, 8), 2)::DOUBLE AS avg_close,
       round(((level - base) / base * 100)::DECIMAL(38, 8), 2)::DOUBLE AS sector_return_pct
FROM (
    SELECT date, sector, avg(close) AS level, first(avg(close)) OVER (PARTITION BY sector ORDER BY date) AS base
    FROM listed_bars
    WHERE sector IS NOT NULL
    GROUP BY date, sector
)
