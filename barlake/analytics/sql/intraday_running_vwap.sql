SELECT tick_id, ticker, traded_at, (sum(shares) OVER today)::BIGINT AS running_shares,
       sum(price * shares) OVER today / sum(shares) OVER today AS running_vwap,
       (price - max(price) OVER today) / max(price) OVER today * 100 AS drawdown_pct
FROM ticks
WINDOW today AS (PARTITION BY ticker, date ORDER BY traded_at, tick_id)
