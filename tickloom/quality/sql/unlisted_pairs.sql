SELECT pair, count(*) AS tick_count, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM $distinct_ticks
WHERE pair NOT IN (SELECT pair FROM listed_pairs)
GROUP BY pair
