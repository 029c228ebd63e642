SELECT ticker_a, ticker_b, correlation FROM correlations WHERE ticker_a = 'QUELMY' AND ticker_b = 'ZORVAQ'
