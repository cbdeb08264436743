SELECT time_bucket(INTERVAL 5 MINUTE, btc_time) AS window_start, count(*) AS match_count,
       last(m.btc_indexed ORDER BY btc_time, eth_time) AS btc_indexed,
       last(m.eth_indexed ORDER BY btc_time, eth_time) AS eth_indexed,
       min(m.btc_indexed - m.eth_indexed) AS min_divergence,
       max(m.btc_indexed - m.eth_indexed) AS max_divergence
FROM $indexed_matches m
WHERE m.btc_indexed IS NOT NULL AND m.eth_indexed IS NOT NULL
GROUP BY window_start
