SELECT date, upper(ticker) AS ticker, if(open::VARCHAR LIKE '%nan', NULL, open) AS open,
       if(high::VARCHAR LIKE '%nan', NULL, high) AS high,
       if(low::VARCHAR LIKE '%nan', NULL, low) AS low, close, try_cast(trunc(volume) AS BIGINT) AS volume
FROM wide_prices UNPIVOT INCLUDE NULLS ((open, high, low, close, volume) FOR ticker IN (
    (open_avorix, high_avorix, low_avorix, close_avorix, volume_avorix) AS avorix,
    (open_belqon, high_belqon, low_belqon, close_belqon, volume_belqon) AS belqon,
    (open_cynthu, high_cynthu, low_cynthu, close_cynthu, volume_cynthu) AS cynthu,
    (open_dorvex, high_dorvex, low_dorvex, close_dorvex, volume_dorvex) AS dorvex,
    (open_eluniq, high_eluniq, low_eluniq, close_eluniq, volume_eluniq) AS eluniq,
    (open_fyrano, high_fyrano, low_fyrano, close_fyrano, volume_fyrano) AS fyrano,
    (open_golveq, high_golveq, low_golveq, close_golveq, volume_golveq) AS golveq
))
WHERE close::VARCHAR NOT LIKE '%nan'
