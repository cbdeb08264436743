WITH prices AS (SELECT pair, ingested_at, epoch_us(ingested_at) AS micros, price FROM $distinct_ticks)
SELECT tick.pair, tick.ingested_at, count(candidate.price) AS candidate_count,
       min(candidate.ingested_at) AS oldest_time, max(candidate.ingested_at) AS newest_time,
       min(candidate.price) AS low_price, max(candidate.price) AS high_price
FROM prices tick
LEFT JOIN (FROM prices WHERE price IS NOT NULL) candidate
       ON candidate.pair = tick.pair
      AND candidate.micros BETWEEN tick.micros - 150 * 60000000::BIGINT AND tick.micros - 28 * 60000000
GROUP BY ALL
