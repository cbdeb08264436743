SELECT pair, ingested_at, vwap_24h, count(traded) OVER last_day AS trade_count,
       sum(price * traded) OVER last_day / sum(traded) OVER last_day AS own_vwap,
       avg(price) FILTER (traded IS NOT NULL) OVER last_day AS simple_average
FROM (SELECT *, CASE WHEN price > 0 AND last_trade_volume > 0 THEN last_trade_volume END AS traded FROM $distinct_ticks)
WINDOW last_day AS (PARTITION BY pair ORDER BY epoch_us(ingested_at) RANGE 86400000000 PRECEDING)
