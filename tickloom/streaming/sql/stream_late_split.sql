WITH judged AS (
    SELECT *, coalesce(ingested_at + INTERVAL 60 MINUTE < max(ingested_at) OVER (
               ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
    FROM $distinct_ticks
)
SELECT pair, time_bucket(INTERVAL 30 MINUTE, ingested_at) AS window_start,
       count(*) FILTER (NOT is_late) AS accepted_ticks,
       count(*) FILTER (is_late) AS late_ticks,
       last(price ORDER BY ingested_at) FILTER (NOT is_late) AS close_price
FROM judged
GROUP BY ALL
