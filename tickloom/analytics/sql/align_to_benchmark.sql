WITH prices AS (SELECT pair, ingested_at, epoch_us(ingested_at) AS micros, price FROM $distinct_ticks)
SELECT tick.pair, tick.ingested_at, tick.price, market.ingested_at AS benchmark_time,
       market.price AS benchmark_price, tick.price / market.price AS price_ratio
FROM (FROM prices WHERE pair <> 'XBTUSD') tick
LEFT JOIN (FROM prices WHERE pair = 'XBTUSD' AND price > 0) market
       ON market.micros > tick.micros - 31000000 AND market.micros < tick.micros + 31000000
QUALIFY 1 = row_number() OVER (
    PARTITION BY tick.pair, tick.micros ORDER BY abs(market.micros - tick.micros), market.micros)
