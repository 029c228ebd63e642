SELECT date, ticker, status FROM history WHERE status <> 'valid'
