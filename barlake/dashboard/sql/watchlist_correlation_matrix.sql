SELECT watchlist_id, ticker_a, ticker_b, coalesce(common_days, 0) AS common_days,
       if(ticker_a = ticker_b, 1, correlation) AS correlation
FROM (
    SELECT DISTINCT watchlist_id, a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM watchlist_members a JOIN watchlist_members b USING (watchlist_id)
) LEFT JOIN correlations USING (ticker_a, ticker_b)
