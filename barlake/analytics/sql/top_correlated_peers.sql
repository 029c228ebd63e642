SELECT ticker_a AS ticker,
       (row_number() OVER (PARTITION BY ticker_a ORDER BY correlation DESC, ticker_b))::INT AS place,
       ticker_b AS peer, common_days, correlation
FROM correlations JOIN dim_ticker a ON a.ticker = ticker_a JOIN dim_ticker b ON b.ticker = ticker_b
WHERE ticker_a <> ticker_b AND a.industry = b.industry AND common_days >= 60 AND correlation IS NOT NULL
QUALIFY place <= 5
