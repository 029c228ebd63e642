SELECT ticker, company_name, sector,
       round(latest::DECIMAL(38, 8), 2)::DOUBLE AS current_price,
       round(((latest - ytd) / ytd * 100)::DECIMAL(38, 8), 2)::DOUBLE AS ytd_return_pct,
       round(((latest - one) / one * 100)::DECIMAL(38, 8), 2)::DOUBLE AS one_month_return_pct,
       round(((latest - three) / three * 100)::DECIMAL(38, 8), 2)::DOUBLE AS three_month_return_pct
FROM (
    SELECT ticker, company_name, sector, arg_max(close, date) AS latest,
           arg_min(close, date) FILTER (date >= '2025-01-01') AS ytd,
           arg_min(close, date) FILTER (date >= '2025-06-30') AS one,
           arg_min(close, date) FILTER (date >= '2025-04-30') AS three
    FROM listed_bars
    GROUP BY ALL
)
