WITH seen_bars AS (
    SELECT reading, ticker, date, date = max(date) OVER (PARTITION BY reading) AS is_last
    FROM (SELECT unnest([1, 2]) AS reading, * FROM history UNION ALL BY NAME SELECT 2 AS reading, * FROM newly_fetched)
    WHERE status = 'valid'
),
seen_companies AS (
    SELECT 1 AS reading, ticker, sector FROM dim_ticker UNION ALL SELECT 2, ticker, sector FROM updated_companies
),
listed AS (SELECT * FROM seen_bars JOIN seen_companies USING (reading, ticker)),
seen_rows(grain, reading, date) AS (
    SELECT unnest(['landing', 'bronze', 'silver']), 2, date FROM newly_fetched
    UNION ALL SELECT 'bronze', unnest([1, 2]), date FROM bronze_prices
    UNION ALL SELECT 'silver', unnest([1, 2]), date FROM history
    UNION ALL SELECT 'company', reading, NULL FROM seen_companies
    UNION ALL SELECT 'bar', reading, date FROM listed
    UNION ALL SELECT 'ticker', reading, NULL FROM listed GROUP BY reading, ticker
    UNION ALL SELECT 'month', reading, NULL FROM listed GROUP BY reading, ticker, date_trunc('month', date)
    UNION ALL SELECT 'sector', reading, date FROM listed WHERE sector IS NOT NULL GROUP BY reading, sector, date
    UNION ALL SELECT 'trading', reading, NULL FROM listed WHERE is_last
),
objects(object_name, grain, column_names) AS (VALUES
    ('landing_stock_prices', 'landing', 'date,ticker,open,high,low,close,volume'),
    ('bronze_stock_prices', 'bronze', 'date,ticker,open,high,low,close,volume'),
    ('silver_stock_prices', 'silver', 'date,ticker,open,high,low,close,volume,load_date,status'),
    ('dim_ticker', 'company', 'ticker,company_name,sector,industry,currency'),
    ('gold_daily_returns', 'bar', 'date,ticker,company_name,sector,close,prev_close,daily_return_pct'),
    ('gold_moving_average', 'bar', 'date,ticker,company_name,close,ma_30d,ma_90d'),
    ('gold_cumulative_returns', 'bar', 'date,ticker,company_name,sector,close,cumulative_return_pct'),
    ('gold_volatility', 'bar', 'date,ticker,company_name,sector,volatility_30d,volatility_90d,volatility_180d'),
    ('gold_drawdown', 'bar', 'date,ticker,company_name,close,peak_price,drawdown_pct'),
    ('gold_volume_vs_price', 'bar', 'date,ticker,company_name,close,volume,avg_volume_30d,volume_signal'),
    ('gold_monthly_volume', 'month', 'month,ticker,company_name,sector,avg_daily_volume,total_volume'),
    ('gold_sector_comparison', 'sector', 'date,sector,avg_close,sector_return_pct'),
    ('gold_performance_summary', 'ticker',
     'ticker,company_name,sector,current_price,ytd_return_pct,one_month_return_pct,three_month_return_pct'),
    ('gold_best_worst_performers', 'trading',
     'ticker,company_name,sector,latest_close,close_30d,close_90d,close_180d,'
     || 'return_30d_pct,return_90d_pct,return_180d_pct,rank_best'),
    ('gold_correlation', NULL, 'ticker_a,ticker_b,correlation'),
    ('gold_correlation_full', NULL, 'ticker_a,ticker_b,correlation')
)
SELECT object_name, if(object_name LIKE 'gold%', 'view', 'table') AS kind, column_names,
       if(objects.grain IS NULL, NULL, count(*) FILTER (reading = 1)) AS rows_before,
       if(objects.grain IS NULL, NULL, count(*) FILTER (reading = 2)) AS rows_after,
       max(date) FILTER (reading = 2) AS latest_date
FROM objects LEFT JOIN seen_rows ON objects.grain = seen_rows.grain
GROUP BY object_name, objects.grain, column_names
