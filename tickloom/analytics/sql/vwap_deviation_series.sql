SELECT pair, time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour_start, count(*) AS tick_count,
       count(*) FILTER (price > vwap_24h) AS above_count, count(*) FILTER (price < vwap_24h) AS below_count,
       avg(pct_from_vwap) AS mean_pct, min(pct_from_vwap) AS min_pct, max(pct_from_vwap) AS max_pct,
       last(pct_from_vwap ORDER BY ingested_at) AS last_pct
FROM $gold_vwap_deviation
WHERE pct_from_vwap IS NOT NULL
GROUP BY ALL
