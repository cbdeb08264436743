WITH seen AS (
    SELECT *, epoch_us(arrived_at) // 300000000 AS refresh,
           greatest((epoch_us(arrived_at) - epoch_us(ingested_at)) // 1000000, 0) AS delay
    FROM $distinct_ticks
), marked AS (
    SELECT *, max(ingested_at) OVER (ORDER BY refresh RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM seen
)
SELECT pair, event_date, count(*) AS tick_count, count(*) FILTER (ingested_at <= mark) AS lost_ticks,
       count(*) FILTER (delay > 3600) AS over_an_hour, max(delay) AS max_delay_seconds
FROM marked
GROUP BY ALL
