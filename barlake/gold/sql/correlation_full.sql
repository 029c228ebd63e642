SELECT ticker_a, ticker_b, correlation FROM correlations WHERE ticker_a <> ticker_b
UNION
SELECT ticker_a, ticker_a, 1 FROM correlations WHERE ticker_a <> ticker_b
