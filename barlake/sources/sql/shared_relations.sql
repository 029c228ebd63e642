-- Relations that the SQL definitions share.
-- NaN is recognized by its text: Parquet statistics leave it out, and DuckDB then takes isnan() to be false.
WITH
raw_rows AS NOT MATERIALIZED (
    SELECT 'history' AS origin, * FROM bronze_prices
    UNION ALL BY NAME
    SELECT 'staged' AS origin, * FROM landing_prices
    UNION ALL BY NAME
    SELECT 'fetched' AS origin, fetch_id, fetched_at, entry.date, ticker,
           entry.cells[list_position(header, 'Open_' || ticker)] AS open,
           entry.cells[list_position(header, 'High_' || ticker)] AS high,
           entry.cells[list_position(header, 'Low_' || ticker)] AS low,
           entry.cells[list_position(header, 'Close_' || ticker)] AS close,
           try_cast(trunc(entry.cells[list_position(header, 'Volume_' || ticker)]) AS BIGINT) AS volume
    FROM (
        SELECT fetch_id, fetched_at, header, ticker, unnest(frame) AS entry
        FROM (SELECT *, unnest(list_distinct(requested)) AS ticker FROM fetch_responses)
        WHERE list_has_all(header, [m || '_' || ticker FOR m IN ['Open', 'High', 'Low', 'Close', 'Volume']])
    )
),
validated AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN open IS NULL OR close IS NULL THEN 'invalid_null'
                WHEN least(open, close) <= 0 THEN 'invalid_price'
                WHEN high < low THEN 'invalid_high_low'
                WHEN close NOT BETWEEN low AND high THEN 'invalid_close_range'
                WHEN volume <= 0 THEN 'invalid_volume'
                ELSE 'valid' END AS status
    FROM (
        SELECT * REPLACE (if(open::VARCHAR LIKE '%nan', NULL, open) AS open,
                          if(high::VARCHAR LIKE '%nan', NULL, high) AS high,
                          if(low::VARCHAR LIKE '%nan', NULL, low) AS low,
                          if(close::VARCHAR LIKE '%nan', NULL, close) AS close)
        FROM raw_rows
    )
),
history AS (
    SELECT DISTINCT date, ticker, open, high, low, close, volume, status FROM validated WHERE origin = 'history'
),
mark AS (SELECT max(date) AS last_stored FROM bronze_prices),
staged AS (SELECT * EXCLUDE (origin) FROM validated WHERE origin = 'staged'),
fetched AS (
    SELECT date, ticker, open, high, low, close, volume, status
    FROM validated
    WHERE origin = 'fetched' AND close IS NOT NULL AND date < '2025-08-19'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
newly_fetched AS (
    SELECT * FROM fetched WHERE date > coalesce((SELECT last_stored FROM mark), TIMESTAMP '2023-08-20')
),
updated_companies AS (
    SELECT DISTINCT * FROM ticker_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY ticker)
    UNION ALL BY NAME
    SELECT * FROM dim_ticker AS stored
    WHERE NOT EXISTS (SELECT 1 FROM ticker_updates AS sent WHERE sent.ticker IS NOT DISTINCT FROM stored.ticker)
),
bars AS (
    SELECT *, (close - prev_close) / prev_close AS daily_return,
           (2 * volume_sum + volume_count) // (2 * volume_count) AS mean_volume,
           coalesce(2 * volume_count * volume::HUGEINT > 3 * volume_sum, false) AS is_spike
    FROM (
        SELECT * EXCLUDE (status),
               row_number() OVER past AS bar_number,
               lag(close) OVER past AS prev_close,
               first(close) OVER past AS first_close,
               max(close) OVER past AS peak,
               avg(close) OVER (past ROWS 29 PRECEDING) AS mean_30,
               avg(close) OVER (past ROWS 89 PRECEDING) AS mean_90,
               sum(volume) OVER (past ROWS 29 PRECEDING) AS volume_sum,
               count(volume) OVER (past ROWS 29 PRECEDING) AS volume_count
        FROM history
        WHERE status = 'valid'
        WINDOW past AS (PARTITION BY ticker ORDER BY date)
    )
),
bridged_bars AS (
    SELECT ticker, date, bridge, coalesce(bridge, close) AS close,
           coalesce(bridge, if(open < low OR open > high, close, open)) AS first_price
    FROM (
        SELECT *, least(greatest(close, around[(len(around) + 1) // 2]), around[len(around) // 2 + 1]) AS middle,
               if(close / middle BETWEEN 0.55 AND 1.8, NULL, middle) AS bridge
        FROM (
            SELECT *, list_sort(list(close) OVER (
                PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS around
            FROM history WHERE status = 'valid'
        )
    )
),
rescaled_bars AS (
    SELECT *,
           [r FOR r IN flatten([[n, 1 / n]
                                FOR n IN [1.5, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50]::DOUBLE[]])
            IF abs(gap / r - 1) <= 0.05 AND abs(shift / r - 1) <= 0.18][1] AS split,
           if(step * coalesce(split, 1) BETWEEN 0.55 AND 1.8, split, 1 / step) AS ratio
    FROM (
        SELECT *, close / lag(close) OVER past AS step, lag(close) OVER past / first_price AS gap,
               if(count(*) OVER earlier = 3, median(close) OVER earlier, lag(close) OVER past)
               / if(count(*) OVER later = 3, median(close) OVER later, lead(close) OVER past) AS shift
        FROM bridged_bars
        WINDOW past AS (PARTITION BY ticker ORDER BY date), earlier AS (past ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
               later AS (past ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    )
),
repaired_bars AS (
    SELECT *, (close - lag(close) OVER past) / lag(close) OVER past AS daily_return
    FROM (
        SELECT ticker, date, close * product(coalesce(ratio, 1)) OVER (PARTITION BY ticker ORDER BY date) AS close,
               coalesce(bridge, ratio) IS NOT NULL AS repaired
        FROM rescaled_bars
    )
    WINDOW past AS (PARTITION BY ticker ORDER BY date)
),
listed_bars AS (SELECT * FROM bars JOIN dim_ticker USING (ticker)),
daily_returns AS (SELECT ticker, date, daily_return FROM bars WHERE bar_number > 1),
return_pairs AS NOT MATERIALIZED (
    SELECT date, a.ticker AS ticker_a, b.ticker AS ticker_b, a.daily_return AS x, b.daily_return AS y
    FROM daily_returns a JOIN daily_returns b USING (date)
),
correlations AS (
    SELECT ticker_a, ticker_b, count(*) AS common_days,
           CASE WHEN min(x) < max(x) AND min(y) < max(y)
                THEN round(corr(x, y)::DECIMAL(38, 8), 4)::DOUBLE END AS correlation
    FROM return_pairs
    GROUP BY ALL
),
ticks AS (
    SELECT DISTINCT *, traded_at::DATE::TIMESTAMP AS date
    FROM intraday_ticks
    WHERE price > 0 AND price::VARCHAR NOT LIKE '%nan' AND shares > 0
)
