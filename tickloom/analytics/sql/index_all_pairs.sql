SELECT *, rank() OVER (PARTITION BY window_start ORDER BY price_indexed DESC)::INT AS index_rank
FROM (
    SELECT pair, time_bucket(INTERVAL 30 MINUTE, ingested_at) AS window_start, base_price,
           arg_max(price, ingested_at) AS close_price, round(close_price / base_price * 100, 4) AS price_indexed
    FROM (SELECT *, arg_min(price, ingested_at) OVER (PARTITION BY pair) AS base_price FROM ticks WHERE price > 0)
    GROUP BY pair, window_start, base_price
)
