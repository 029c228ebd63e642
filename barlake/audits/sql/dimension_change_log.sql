SELECT update_id, ticker, attribute,
       lag(new_value) OVER (PARTITION BY ticker, attribute ORDER BY update_id NULLS FIRST) AS old_value, new_value
FROM (SELECT * FROM ticker_updates UNION BY NAME SELECT * FROM dim_ticker)
     UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (company_name, sector, industry, currency))
QUALIFY update_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
