SELECT pair, min(ingested_at) AS first_tick, max(ingested_at) AS last_tick, count(*) AS tick_count
FROM (
    SELECT *, count(*) FILTER (ingested_at > previous_ingested_at + INTERVAL 5 MINUTE)
                  OVER (PARTITION BY pair ORDER BY ingested_at) AS pauses
    FROM $stream_tick_gaps
)
GROUP BY pair, pauses
