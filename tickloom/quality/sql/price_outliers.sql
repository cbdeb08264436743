SELECT pair, ingested_at, price, quantile_disc(price, 0.5) OVER own_window AS median_price,
       round((price / median_price - 1) * 100, 4) AS deviation_pct
FROM $distinct_ticks
WHERE price > 0
WINDOW own_window AS (PARTITION BY pair, epoch_us(ingested_at) // 1800000000)
QUALIFY count(*) OVER own_window >= 5 AND abs(deviation_pct) > 5
