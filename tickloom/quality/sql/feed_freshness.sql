SELECT pair, count(ingested_at) AS tick_count, max(ingested_at) AS last_ingested_at,
       (epoch_us(mark) - epoch_us(last_ingested_at)) // 1000000 AS seconds_behind,
       CASE WHEN tick_count = 0 THEN 'NEVER' WHEN seconds_behind > 3 * poll_seconds::BIGINT THEN 'STALE'
            ELSE 'FRESH' END AS status
FROM listed_pairs
LEFT JOIN $distinct_ticks USING (pair), (SELECT max(ingested_at) AS mark FROM ticks)
GROUP BY pair, poll_seconds, mark
