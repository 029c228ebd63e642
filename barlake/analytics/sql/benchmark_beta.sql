SELECT ticker_b AS ticker, year(date)::INT AS calendar_year, count(*) AS common_days,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM return_pairs
WHERE ticker_a = 'MKTALL' AND ticker_b <> 'MKTALL'
GROUP BY ALL
