WITH closes AS (
    SELECT *, epoch_us(ingested_at) // 1800000000 AS step
    FROM $gold_vwap_deviation
    WHERE price > 0 AND vwap_24h > 0
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY pair, step)
)
SELECT greatest(-5, least(5, floor(now.pct_from_vwap)))::INT AS deviation_band, count(*) AS case_count,
       count(*) FILTER (later.price > now.price) AS rises, count(*) FILTER (later.price < now.price) AS falls,
       avg((later.price / now.price - 1) * 100) AS mean_move,
       median((later.price / now.price - 1) * 100) AS median_move
FROM closes now JOIN closes later ON later.pair = now.pair AND later.step = now.step + 1
GROUP BY deviation_band
