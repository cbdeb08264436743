SELECT pair, time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour_start, count(*) AS tick_count,
       count(*) FILTER (percent_change <= -1) AS drops, count(*) FILTER (percent_change >= 1) AS spikes,
       (drops + spikes) / tick_count AS alert_rate
FROM $lookback_price_change
GROUP BY pair, hour_start
