SELECT ticks.ticker, ticks.date, tick_id, traded_at, price, close AS prev_close
FROM ticks ASOF JOIN bars ON ticks.ticker = bars.ticker AND ticks.date > bars.date
WHERE price / close > 1.05 OR price / close < 0.95
QUALIFY row_number() OVER (PARTITION BY ticks.ticker, ticks.date ORDER BY traded_at, tick_id) = 1
