WITH RECURSIVE reached(ticker, other) AS (
    SELECT DISTINCT ticker, ticker FROM bars
    UNION
    SELECT ticker, ticker_b
    FROM reached JOIN correlations ON ticker_a = other
    WHERE common_days >= 60 AND correlation >= 0.8
)
SELECT ticker, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ticker
