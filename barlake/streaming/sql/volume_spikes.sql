SELECT ticker, date, volume, mean_volume::BIGINT AS avg_volume_30d FROM bars WHERE is_spike
