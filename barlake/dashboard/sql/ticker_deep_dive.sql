SELECT date, ticker, company_name, close,
       round(mean_30::DECIMAL(38, 8), 2)::DOUBLE AS ma_30d,
       round(mean_90::DECIMAL(38, 8), 2)::DOUBLE AS ma_90d,
       round(((close - peak) / peak * 100)::DECIMAL(38, 8), 2)::DOUBLE AS drawdown_pct,
       volume, mean_volume::BIGINT AS avg_volume_30d, if(is_spike, 'high_volume', 'normal_volume') AS volume_signal
FROM listed_bars
