SELECT date, ticker, company_name, close, volume, mean_volume::BIGINT AS avg_volume_30d,
       if(is_spike, 'high_volume', 'normal_volume') AS volume_signal
FROM listed_bars
