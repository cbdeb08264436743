SELECT *, polls / sum(polls) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, outcome,
           count(*) AS polls, count(DISTINCT pair) AS pair_count
    FROM $response_outcomes
    GROUP BY ALL
)
