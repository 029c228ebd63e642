SELECT fetch_id, ticker,
       array_to_string([m FOR m IN ['Open', 'High', 'Low', 'Close', 'Volume']
                        IF NOT list_contains(coalesce(header, []), m || '_' || ticker)], ',') AS missing_metrics
FROM (SELECT fetch_id, header, unnest(list_distinct(requested)) AS ticker FROM fetch_responses WHERE len(frame) > 0)
WHERE missing_metrics <> ''
